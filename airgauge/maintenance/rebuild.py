"""Reprocess the raw message log into a corrected readings table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.clock import (
    LOCAL_ZONE,
    MICROSECOND,
    to_date,
    to_local,
    whole_periods,
)
from airgauge.functions.measures import MEASURES, MeasurementLimits
from airgauge.maintenance.salvage import with_recovered_values
from airgauge.operators.decode import parse_bodies
from airgauge.operators.readings import first_row_per_key, drop_null_sensor_ids
from airgauge.operators.skew import lookup_join
from airgauge.quality.clocks import CLOCK_TOLERANCE_SECONDS, estimate_clock_offsets
from airgauge.quality.coverage import with_suggested_id
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import MESSAGES_SCHEMA, VALUES_SCHEMA
from airgauge.sources.scratch import materialize, short_lived_scratch, work_folder
from airgauge.sources.tables import VersionedTable, new_commit_id

REBUILT_READINGS_SCHEMA = {
    "message_id": "bigint",
    "sensor_id": "string",
    "date_time": "timestamp_ntz",
    "time_source": "string",
    **VALUES_SCHEMA,
}
REJECTED_MESSAGES_SCHEMA = {**MESSAGES_SCHEMA, "reason": "string"}

# After clock offset correction, a longer delay indicates a clock jump rather than a late-arriving reading.
MAX_ARRIVAL_DELAY = timedelta(days=7)


def _parse_messages_leniently(
    messages: DataFrame, limits: MeasurementLimits
) -> DataFrame:
    """Parse messages and recover misformatted values, replacing each body with its hash to keep shuffles small."""
    parsed = with_recovered_values(parse_bodies(messages), limits)
    float_cols = {
        name: F.coalesce(F.col(name).cast("float"), f"{name}_recovered")
        for name in MEASURES
    }
    validated_cols = (
        F.when(limits.within(name, value), value).alias(MEASURES[name])
        for name, value in float_cols.items()
    )
    body_hash = F.unhex(F.sha2("body", 256)).alias("content")
    return parsed.select(
        "message_id",
        "enqueued_time",
        "device_id",
        "device_time",
        "sensor_id",
        body_hash,
        *validated_cols,
    )


def _with_corrected_sensor_ids(readings: DataFrame, stations: DataFrame) -> DataFrame:
    unregistered_ids = (
        readings.select("sensor_id").distinct().join(stations, "sensor_id", "left_anti")
    )
    id_corrections = materialize(with_suggested_id(unregistered_ids, stations).dropna())
    joined = lookup_join(readings, id_corrections, ["sensor_id"], "left")
    return joined.withColumn("sensor_id", F.coalesce("suggested_id", "sensor_id"))


def _with_corrected_times(
    readings: DataFrame, clock_offsets: DataFrame, zone: str
) -> DataFrame:
    """Set ``date_time`` to device time minus that day's clock offset, falling back to arrival time if implausible."""
    join_keys = ["device_id", "arrival_date"]
    joined = lookup_join(
        readings.withColumn("arrival_date", to_date("enqueued_time")),
        clock_offsets,
        join_keys,
        "left",
    )
    raw_delay_us = whole_periods(
        F.col("enqueued_time") - F.col("device_time"), MICROSECOND
    )
    delay_us = raw_delay_us + F.round(F.col("ahead_s") * 1e6).cast("bigint")
    is_plausible = delay_us.between(
        -CLOCK_TOLERANCE_SECONDS * 1_000_000, MAX_ARRIVAL_DELAY // MICROSECOND
    )
    event_time_utc = F.col("enqueued_time") - F.when(
        is_plausible & (delay_us > 0), delay_us
    ).otherwise(0) * F.lit(MICROSECOND)
    time_source = F.when(is_plausible, "device").otherwise("arrival")
    return joined.withColumns(
        {"date_time": to_local(event_time_utc, zone), "time_source": time_source}
    )


class RebuiltLog:
    """Two tables under ``base_dir`` that hold each message once: ``readings`` (accepted) or ``left_out`` (rejected)."""

    def __init__(self, base_dir: Folder):
        self.readings = VersionedTable(
            base_dir / "rebuilt_readings", REBUILT_READINGS_SCHEMA, by_day="date_time"
        )
        self.left_out = VersionedTable(
            base_dir / "left_out_messages", REJECTED_MESSAGES_SCHEMA
        )

    @short_lived_scratch()
    def rebuild(
        self,
        messages: DataFrame,
        stations: DataFrame,
        limits: MeasurementLimits,
        zone: str = LOCAL_ZONE,
    ) -> None:
        """Deduplicate messages that have a sensor id by body, keeping the first arrival, and overwrite both tables.

        Quoted numbers and values with wrong-case keys are recovered, and out-of-range values become null. An
        unregistered id is mapped to the registered id that differs from it only in case or surrounding spaces.
        """
        parsed = materialize(_parse_messages_leniently(messages, limits))
        commit_id = new_commit_id()
        deduplicated = materialize(
            first_row_per_key(
                drop_null_sensor_ids(parsed), ["content"], "enqueued_time", "message_id"
            ).drop("content")
        )
        clock_offsets = materialize(estimate_clock_offsets(parsed))
        self.readings.replace(
            _with_corrected_times(
                _with_corrected_sensor_ids(deduplicated, stations), clock_offsets, zone
            ),
            commit_id,
        )

        reason = (
            F.when(F.isnull("sensor_id"), "no_sensor").otherwise("copy").alias("reason")
        )
        rejected = materialize(
            parsed.select("message_id", reason)
            .distinct()
            .join(deduplicated, "message_id", "left_anti")
        )
        self.left_out.replace(
            lookup_join(messages, rejected, ["message_id"]).distinct(), commit_id
        )


def readings_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Rebuild the readings from the raw log, removing duplicates and correcting values, sensor ids and timestamps."""
    dataset = Dataset(spark, data_dir)
    tables = RebuiltLog(work_folder(spark, output))
    tables.rebuild(dataset.messages_to_decode, dataset.stations, dataset.limits, zone)
    return tables.readings.read()
