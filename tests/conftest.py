"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airgauge.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, start_session
from airgauge.sources.folder import Folder
from tests.network import write_edge_case_network, write_network


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_network(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_network(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def any_data(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample dataset, and on the edge-case dataset with the large-data code paths forced."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_data")


@pytest.fixture
def home(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "home"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: Mapping[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force the large-data code paths on small inputs: split groups into chunks and disable broadcasting."""
    configure(
        {
            MAX_GROUP_ROWS.key: 2,
            MAX_BROADCAST_ROWS.key: -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-data and large-data strategies for groups and lookups."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
