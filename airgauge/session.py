"""Spark session setup and size limits that can be configured per session.

These settings only affect performance; the jobs produce the same results in any session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class RowLimit(NamedTuple):
    """A configurable row count that affects a job's execution strategy, but not its result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value from the session config, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


MAX_GROUP_ROWS = RowLimit("spark.airgauge.maxGroupRows", 200_000)
MAX_BROADCAST_ROWS = RowLimit("spark.airgauge.maxBroadcastRows", 500_000)

# Salt count for stream lookups too large to broadcast. A stream's hot keys are unknown, so every lookup row is replicated.
STREAM_SALTS = RowLimit("spark.airgauge.streamSalts", 16)

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, every streaming query would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_STREAMING = "org.apache.spark.sql.execution.streaming"

# On a local disk, the default checkpoint file manager spawns several shell commands for every file.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}

# Use RocksDB because the open-window state of a large sensor network does not fit in executor heap memory.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(master: str | None) -> bool:
    """Return whether the master URL runs Spark in single-process local mode."""
    return master is not None and (master == "local" or master.startswith("local["))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Enable concurrent file writers, so a task can write up to ``count`` output partitions without sorting its rows."""
    with session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(count + 1)
    ):
        yield


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``master``, which defaults to the master set by ``spark-submit``.

    ``settings`` take precedence over all other config. Local or cluster defaults apply only to unset keys.
    """
    builder = SparkSession.builder.appName("airgauge").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    local_defaults = {
        **LOCAL_DEFAULTS,
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
    }
    for key, value in (
        local_defaults if is_local(sc.master) else CLUSTER_DEFAULTS
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
