"""The service as a TOML file describes it; ``examples/service.toml`` shows every setting."""

import os
import re
import tomllib
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from airgauge.functions.aqi import LEGACY
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.hub import open_source
from airgauge.sources.schemas import READINGS_SCHEMA, SCORE_HISTORY_SCHEMA
from airgauge.sources.targets import Settings, open_table
from airgauge.streaming.live_service import RUN_LOG, LiveService

_REQUIRED_KEYS = {"home", "source", "readings", "scores"}
_OPTIONAL_KEYS = {"zone", "run_minutes", "bands", "run_log", "triggers"}


def _resolve_env_var(placeholder: re.Match) -> str:
    if placeholder[1] not in os.environ:
        raise ValueError(f"environment variable {placeholder[1]} is not set")
    return os.environ[placeholder[1]]


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def read_toml(path: str | Path) -> Settings:
    """Read a TOML file, expanding ``${NAME}`` environment variables so secrets can stay out of the file."""
    return _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))


def read_settings(path: str | Path) -> Settings:
    """Read the service settings, raising ``ValueError`` on missing or unknown keys."""
    settings = read_toml(path)
    if missing_keys := _REQUIRED_KEYS - settings.keys():
        raise ValueError(f"{path} lacks {', '.join(sorted(missing_keys))}")
    if unknown_keys := settings.keys() - _REQUIRED_KEYS - _OPTIONAL_KEYS:
        raise ValueError(
            f"{path} has the unknown settings {', '.join(sorted(unknown_keys))}"
        )
    return settings


def run_service(spark: SparkSession, settings: Settings, once: bool = False) -> None:
    """Ingest and score until the service is stopped or fails. With ``once``, process the backlog and exit."""
    home_dir = Folder(spark, settings["home"])
    bands = settings.get("bands")
    service = LiveService(
        home_dir,
        open_table(spark, settings["readings"], READINGS_SCHEMA),
        open_table(spark, settings["scores"], SCORE_HISTORY_SCHEMA),
        open_table(
            spark,
            settings.get("run_log", {"path": (home_dir / "run_log").path}),
            RUN_LOG,
        ),
        Dataset(spark, bands["data_dir"]).scheme(bands["scheme"]) if bands else LEGACY,
        **{
            name: settings[name] for name in ("zone", "run_minutes") if name in settings
        },
    )
    messages = open_source(spark, settings["source"])
    if once:
        service.catch_up(messages)
    else:
        service.serve(messages, **settings.get("triggers", {}))
