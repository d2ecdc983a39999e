"""Tests for the CLI and the service settings file."""

from pathlib import Path

import pytest

from airgauge.catalog import get_jobs
from airgauge.cli import build_parser, execute, main
from airgauge.deployment import read_settings
from airgauge.sources.schemas import (
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    SCORE_HISTORY_SCHEMA,
)
from tests.compare import assert_rows
from tests.network import at, make_reading, write_network, write_table

REPO_ROOT = Path(__file__).parents[1]


def command(spark, *args):
    execute(spark, build_parser().parse_args(list(map(str, args))))


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_jobs()
    )
    readme = (REPO_ROOT / "README.md").read_text("utf-8")
    assert [name for name in get_jobs() if f"`{name}`" not in readme] == []


def test_job_accepts_parameters_as_cli_options(spark, tmp_path):
    data_dir = write_network(
        tmp_path, iot_data=[make_reading("a", at(hour, 30)) for hour in range(6)]
    )
    options = [
        "--hour",
        "2024-03-04T03:00",
        "--lookback-hours",
        1,
        "--no-newest-first",
        "--save",
        tmp_path / "saved",
    ]
    command(spark, "run", "hourly_rollup", data_dir, *options)
    assert_rows(
        spark.read.parquet(str(tmp_path / "saved")).select("measure_window_end"),
        [(at(2),), (at(3),)],
    )


def test_example_settings_read_secrets_from_environment(monkeypatch):
    settings_path = REPO_ROOT / "examples" / "service.toml"
    for name in ("HUB_LOGIN", "DB_USER", "DB_PASSWORD"):
        monkeypatch.setenv(name, "made-up")
    assert read_settings(settings_path)["readings"]["options"]["password"] == "made-up"
    monkeypatch.delenv("DB_PASSWORD")
    with pytest.raises(ValueError, match="DB_PASSWORD is not set"):
        read_settings(settings_path)


@pytest.mark.parametrize(
    ("keys", "complaint"),
    [
        ("home source", "lacks readings, scores"),
        ("home source readings scores zon", "unknown settings zon"),
    ],
)
def test_rejects_invalid_settings(tmp_path, keys, complaint):
    (tmp_path / "service.toml").write_text(
        "\n".join(f'{key} = ""' for key in keys.split())
    )
    with pytest.raises(ValueError, match=complaint):
        read_settings(tmp_path / "service.toml")
