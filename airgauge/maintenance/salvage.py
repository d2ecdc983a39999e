"""Recover values that ingestion stored as 0 because a device sent them in the wrong format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.clock import LOCAL_ZONE, to_local
from airgauge.functions.columns import any_of, stack_columns
from airgauge.functions.measures import MEASURES, MeasurementLimits
from airgauge.operators.decode import body_text, parse_bodies, with_json_object
from airgauge.sources.dataset import Dataset


def _get_case_insensitive(key: str) -> Column:
    """Return the body's first non-null value whose key matches ``key`` case-insensitively, as a string."""
    return F.get(
        "entries.value", (F.array_position("lowered_keys", key.lower()) - 1).cast("int")
    )


def _is_incomplete() -> Column:
    return F.col("is_object") & any_of(map(F.isnull, ["sensor_id", *MEASURES]))


def with_recovered_values(parsed: DataFrame, limits: MeasurementLimits) -> DataFrame:
    """Fill a null ``sensor_id`` by case-insensitive key lookup, and add a ``<measure>_recovered`` column per measure.

    A value with a wrong-case key, or a quoted number, is recovered if it is within ``limits``. Only
    the few messages with a missing field are parsed a second time.
    """

    def recover_measure(name: str) -> Column:
        value = _get_case_insensitive(name).try_cast("double")
        return F.when(F.isnull(name) & limits.within(name, value), value.cast("float"))

    return (
        with_json_object(
            parsed, "sent", F.when(_is_incomplete(), body_text()), "map<string, string>"
        )
        .withColumn(
            "entries",
            F.filter(F.map_entries("sent"), lambda entry: entry["value"].isNotNull()),
        )
        .withColumn("lowered_keys", F.transform("entries.key", F.lower))
        .withColumn(
            "sensor_id", F.coalesce("sensor_id", _get_case_insensitive("deviceId"))
        )
        .withColumns({f"{name}_recovered": recover_measure(name) for name in MEASURES})
        .drop("sent", "entries", "lowered_keys")
    )


def recover_values(
    messages: DataFrame, limits: MeasurementLimits, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one row per message and measure that strict decoding drops but :func:`with_recovered_values` recovers."""
    incomplete_messages = (
        parse_bodies(messages, device_time=False).filter(_is_incomplete()).distinct()
    )
    unpivoted_values = stack_columns(
        {name: f"{name}_recovered" for name in MEASURES}, "measure"
    )
    local_time = to_local("enqueued_time", zone).alias("date_time")
    return (
        with_recovered_values(incomplete_messages, limits)
        .select("message_id", "sensor_id", local_time, unpivoted_values)
        .dropna()
    )


def salvaged_readings(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the values that ingestion replaced with 0 only because of a wrong-case key or a quoted number."""
    dataset = Dataset(spark, data_dir)
    return recover_values(dataset.messages_to_decode, dataset.limits, zone)
