"""Materialization of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from airgauge.session import is_local, open_files, session_setting
from airgauge.sources.folder import Folder, TemporaryFolder

# Upstream shuffle files are not needed once a table is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Half of Parquet's default row group size, so that two open files buffer no more than one usually does.
_HALF_ROW_GROUP_OPTIONS = {"parquet.block.size": 64 << 20}

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _checkpoint_root(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return Folder(spark, root)
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder(spark, Path(tempfile.gettempdir()).resolve().as_uri())


def work_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """The caller's folder, or else a new one under ``spark.checkpoint.dir`` for this application's life."""
    return Folder(spark, path) if path else TemporaryFolder(_checkpoint_root(spark))


def _new_scratch_table(spark: SparkSession) -> Folder:
    folder = TemporaryFolder(_checkpoint_root(spark))
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder / "rows"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to shared scratch storage and return a DataFrame that reads them back."""
    table_path = _new_scratch_table(rows.sparkSession).path
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(table_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


def materialize_with_subset(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`materialize`, but also return the rows matching ``condition``, stored in a separate partition."""
    spark = rows.sparkSession
    flagged = rows.withColumn("in_subset", condition.eqNullSafe(True))
    table_path = _new_scratch_table(spark).path
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), open_files(spark, 2):
        flagged.write.options(**_HALF_ROW_GROUP_OPTIONS).partitionBy(
            "in_subset"
        ).parquet(table_path)
    materialized = spark.read.schema(flagged.schema).parquet(table_path)
    return materialized.drop("in_subset"), materialized.filter("in_subset").drop(
        "in_subset"
    )


def materialize_partitions(
    rows: DataFrame, partition_id: Column
) -> dict[int, DataFrame]:
    """Like :func:`materialize`, but return one DataFrame per distinct value of the integer ``partition_id``."""
    table = _new_scratch_table(rows.sparkSession)
    rows.withColumn("part", partition_id).hint("rebalance", "part").write.partitionBy(
        "part"
    ).parquet(table.path)
    reader = rows.sparkSession.read.schema(rows.schema)
    return {
        int(name.removeprefix("part=")): reader.parquet((table / name).path)
        for name in table.names("part=")
    }


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote in the block. Required for long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with short_lived_scratch():
        return outer_context.run(materialize, compute())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the context. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
