"""Tests for file-backed tables and scratch storage."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airgauge.sources import dataset
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import to_ddl
from airgauge.sources.scratch import (
    materialize,
    materialize_with_subset,
    short_lived_scratch,
    work_folder,
)
from airgauge.sources.tables import AppendTable, VersionedTable
from tests.compare import assert_rows
from tests.network import at, write_table

SCHEMA = {"key": "string", "time": "timestamp_ntz", "value": "int"}
A = ("a", at(1), 1)
B = ("b", at(30), 2)
UNDATED = (None, None, 3)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), to_ddl(SCHEMA)).coalesce(1)


def inject_failure(df):
    return df.withColumn("value", F.raise_error("disk full"))


def test_append_is_idempotent_per_commit_id(home, frame):
    table = AppendTable(home, SCHEMA)
    assert_rows(table.read(), [])
    for commit_id in ("first", "first", "second"):
        table.append(frame(A, B), commit_id)
    assert_rows(table.read(), [A, A, B, B])
    assert_rows(table.read_between("time", at(1)), [B, B])
    assert_rows(table.read_between("time", at(0), at(30)), [A, A])


def test_failed_append_commits_no_rows_and_can_be_retried(home, frame):
    table = AppendTable(home, SCHEMA, by_day="time")
    with pytest.raises(Exception, match="disk full"):
        table.append(frame(A).union(inject_failure(frame(B))), "only")
    assert_rows(table.read(), [])
    table.append_new(frame(A, B), "key", "only")
    assert_rows(table.read(), [A, B])


def test_read_between_scans_only_matching_partitions_and_preexisting_files(home, frame):
    table = AppendTable(home, SCHEMA, by_day="time")
    far_future_rows = [("c", datetime(year, 1, 1), 4) for year in (2500, 9000)]
    write_table(Path(home.path) / "old.parquet", SCHEMA, [dict(zip(SCHEMA, B))])
    table.append(frame(A, B, UNDATED, *far_future_rows), "new")
    assert home.names("day=") == [
        "day=2024-03-04",
        "day=2024-03-05",
        "day=2099-12-31",
        "day=none",
    ]
    range_df = table.read_between("time", at(25), at(48))
    assert re.findall(r"day=[\w-]+", " ".join(range_df.inputFiles())) == [
        "day=2024-03-05"
    ]
    assert_rows(range_df, [B, B])
    assert_rows(table.read_between("time", datetime(3000, 1, 1)), far_future_rows[1:])
    assert_rows(table.read_commit("new"), [A, B, UNDATED, *far_future_rows])
    assert table.latest() == datetime(9000, 1, 1)


def test_read_includes_preexisting_files(home, frame):
    write_table(Path(home.path) / "old.parquet", SCHEMA, [dict(zip(SCHEMA, A))])
    AppendTable(home, SCHEMA).append(frame(B), "new")
    assert_rows(AppendTable(home, SCHEMA).read(), [A, B])


@pytest.mark.parametrize("by_day", [None, "time"])
def test_append_new_skips_existing_keys(home, frame, by_day):
    table = AppendTable(home, SCHEMA, by_day)
    table.append_new(frame(A), "key", "first")
    table.append_new(frame(("a", at(2), 9), B), "key", "second")
    assert_rows(table.read(), [A, B])


def test_rejects_path_traversal_in_commit_id(home, frame):
    with pytest.raises(ValueError, match="unusable commit id"):
        AppendTable(home, SCHEMA).append(frame(A), "../elsewhere")


@pytest.mark.parametrize("by_day", [None, "time"])
def test_upsert_replaces_by_key_and_ignores_replayed_commit(home, frame, by_day):
    table = VersionedTable(home, SCHEMA, by_day)
    table.upsert(frame(A, B, UNDATED), ["key"], "first")
    snapshot_df = table.read()
    changes = [("a", at(1), 7), ("c", at(2), 8), (None, None, 9)]
    table.upsert(frame(*changes), ["key"], "second")
    table.upsert(frame(A), ["key"], "second")
    assert_rows(table.read(), [B, *changes])
    assert_rows(snapshot_df, [A, B, UNDATED])


def test_upsert_rewrites_only_affected_partitions(home, frame):
    table = VersionedTable(home, SCHEMA, by_day="time")
    table.replace(frame(A, B), "first")
    table.upsert(frame(A), ["key"], "second")
    folders = {
        Path(folder).relative_to(home.path).as_posix()
        for folder in table.current_folders()
    }
    assert folders == {
        "v0000000001-days-second/day=2024-03-04",
        "v0000000000-full-first/day=2024-03-05",
    }
    table.replace(frame(), "third")
    assert_rows(table.read(), [])


def test_failed_replace_leaves_table_unchanged(home, frame):
    table = VersionedTable(home, SCHEMA)
    table.replace(frame(A), "first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(inject_failure(frame(B)), "second")
    assert_rows(table.read(), [A])


def test_retention_removes_only_versions_from_current_run(
    spark, home, frame, monkeypatch
):
    monkeypatch.setattr(VersionedTable, "VERSIONS_KEPT", 1)
    VersionedTable(home, SCHEMA).replace(frame(A), "earlier_run")
    table = VersionedTable(Folder(spark, home.path), SCHEMA)
    for commit_id in "wxyz":
        table.replace(frame(B), commit_id)
    assert [name.split("-")[2] for name in home.names()] == ["earlier_run", "y", "z"]
    assert [folder.split("-")[-1] for folder in table.superseded_folders()] == [
        "earlier_run",
        "y",
    ]


def test_scratch_storage_uses_shared_checkpoint_dir(spark, frame):
    (file,) = materialize(frame(A)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("rows", [(A, B, B, UNDATED), (A,), (B,), ()])
def test_materialized_subset_is_written_to_separate_files(frame, rows):
    materialized_df, subset_df = materialize_with_subset(
        frame(*rows).coalesce(1), F.col("key") == "b"
    )
    assert_rows(materialized_df, rows)
    assert_rows(subset_df, [row for row in rows if row == B])
    assert len(materialized_df.inputFiles()) == len({row == B for row in rows})


def test_short_lived_scratch_removes_only_files_written_in_context(spark, frame):
    existing_df = materialize(frame(A))
    with short_lived_scratch():
        (file,) = materialize(frame(B)).inputFiles()
    assert not Folder(spark, file).exists()
    assert_rows(existing_df.union(materialize(frame(B))), [A, B])


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(spark)


def test_rejects_oversized_settings_table(spark, empty_data, monkeypatch):
    monkeypatch.setattr(dataset, "MAX_SETTINGS_ROWS", 5)
    with pytest.raises(ValueError, match="too many for a settings table"):
        Dataset(spark, empty_data).scheme()
