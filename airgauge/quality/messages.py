"""Hub message checks: payload schema drift, delivery latency, throughput and zero-fill bias."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.clock import truncate_to_hour, seconds_between
from airgauge.functions.columns import case_when, is_finite, is_missing, stack_columns
from airgauge.functions.measures import MEASURES
from airgauge.operators.decode import body_text, parse_bodies, with_json_object
from airgauge.operators.groups import GroupOperations, apply_by_group_size, nearest_rank
from airgauge.operators.readings import first_row_per_key, drop_null_sensor_ids
from airgauge.sources.dataset import Dataset
from airgauge.sources.schemas import BODY_SCHEMA
from airgauge.sources.scratch import materialize

LATE_THRESHOLD_SECONDS = 600

# Maps a value's first character to its JSON type. Assumes every string has been prefixed with a space.
_JSON_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_STRING_MAP_TYPE = "map<string, string>"


def _with_json_structure(messages: DataFrame) -> DataFrame:
    """Replace each JSON object body with its top-level ``keys`` and each value's first character (``initials``).

    In a string map, ``1.5`` and ``"1.5"`` are indistinguishable, so a space is inserted after every quote before
    parsing. This only affects string contents, and the space is stripped from the keys afterwards. Only bodies
    with escape sequences, whose keys may contain embedded quotes, are parsed a second time to extract the keys.
    """
    padded_body = F.replace(body_text(), F.lit('"'), F.lit('" '))
    json_keys = F.when(
        body_text().contains("\\"),
        F.map_keys(F.from_json(body_text(), _STRING_MAP_TYPE)),
    ).otherwise(
        F.transform(
            F.map_keys("sent"), lambda padded_key: F.substr(padded_key, F.lit(2))
        )
    )
    first_chars = F.transform(
        F.map_values("sent"), lambda value: F.substring(value, 1, 1)
    )
    json_objects = with_json_object(
        messages, "sent", padded_body, _STRING_MAP_TYPE
    ).filter(F.isnotnull("sent"))
    return json_objects.withColumns({"keys": json_keys, "initials": first_chars}).drop(
        "body", "sent"
    )


def _explode_keys(json_structures: DataFrame) -> DataFrame:
    keys = F.col("keys")
    key = F.col("json_key")
    first_char = F.col("initial")
    is_last_occurrence = F.size(keys) - F.array_position(F.reverse(keys), key) == F.col(
        "place"
    )
    json_type = case_when(
        [
            (first_char.isNull(), "null"),
            *(
                (first_char == char, type_name)
                for char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items()
            ),
        ]
    )
    return (
        json_structures.withColumn(
            "all_differ", F.size(F.array_distinct(keys)) == F.size(keys)
        )
        .select("*", F.posexplode("initials").alias("place", "initial"))
        .withColumn("json_key", F.get(keys, "place"))
        .filter(F.col("all_differ") | is_last_occurrence)
        .select(
            *json_structures.drop("keys", "initials").columns,
            key,
            json_type.otherwise("number").alias("json_type")
        )
    )


def extract_top_level_keys(messages: DataFrame) -> DataFrame:
    """Return one row per message and top-level ``json_key`` in its body, with the value's ``json_type``."""
    return _explode_keys(_with_json_structure(messages))


def summarize_key_usage(messages: DataFrame) -> DataFrame:
    """Count messages and devices per JSON key and type, with first and last seen times. Bodies are never shuffled."""
    payloads = messages.select("message_id", "device_id", "enqueued_time", "body")
    deduplicated = apply_by_group_size(
        payloads,
        ["device_id"],
        lambda df, group_ops: group_ops.gather(_with_json_structure(df)).distinct(),
    )
    return (
        _explode_keys(deduplicated)
        .groupBy("json_key", "json_type")
        .agg(
            F.col("json_key").isin(*BODY_SCHEMA).alias("declared"),
            F.count("*").alias("messages"),
            F.count_distinct("device_id").alias("devices"),
            F.min("enqueued_time").alias("first_seen"),
            F.max("enqueued_time").alias("last_seen"),
        )
    )


def summarize_delays(messages: DataFrame) -> DataFrame:
    """Compute exact delay statistics (arrival time minus device time, in seconds) per device."""
    delay = F.col("delay")
    delays = parse_bodies(messages, measures=False).withColumn(
        "delay", seconds_between("device_time", "enqueued_time")
    )
    deduplicated = materialize(
        delays.select("device_id", "message_id", delay).distinct().drop("message_id")
    )
    device_stats = deduplicated.groupBy(F.col("device_id").alias("sender")).agg(
        F.count("*").alias("messages"),
        F.count(delay).alias("timed"),
        F.min(delay).alias("min_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count_if(delay > LATE_THRESHOLD_SECONDS).alias("late"),
        F.count_if(delay < 0).alias("ahead"),
    )
    ranks = {"median_delay_s": nearest_rank(50), "p95_delay_s": nearest_rank(95)}
    percentiles = apply_by_group_size(
        deduplicated,
        ["device_id"],
        lambda df, group_ops: group_ops.order_statistics(df, ["delay"], **ranks),
    )
    return (
        percentiles.select("device_id", "delay.*")
        .join(device_stats, F.col("device_id").eqNullSafe(F.col("sender")))
        .select(
            "device_id",
            "messages",
            "timed",
            "min_delay_s",
            *ranks,
            "max_delay_s",
            "late",
            "ahead"
        )
    )


def summarize_throughput(messages: DataFrame) -> DataFrame:
    """Compute throughput metrics per shard and UTC hour.

    A message counts as resent if an earlier one has the same device and body. Subtracting the number of originals
    from each hourly total avoids joining every duplicate back to its original.
    """
    shard_hour_keys = ["shard", truncate_to_hour("enqueued_time").alias("hour_start")]
    body_size = F.zeroifnull(F.length("body")).alias("bytes")
    delivery_counts = messages.groupBy(
        "message_id", "shard", "enqueued_time", body_size
    ).count()
    minute_stats = delivery_counts.groupBy(
        *shard_hour_keys, F.minute("enqueued_time")
    ).agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("messages"),
        F.sum(F.col("count") * F.col("bytes")).alias("body_bytes"),
    )
    sum_aggs = (
        F.sum(name).alias(name) for name in ("deliveries", "messages", "body_bytes")
    )
    hourly_stats = minute_stats.groupBy("shard", "hour_start").agg(
        *sum_aggs, F.max("deliveries").alias("peak_minute")
    )

    # A message with a null device ID or body is never a resend, so use its message ID as the deduplication key.
    digest = F.when(F.isnotnull("device_id"), F.unhex(F.sha2("body", 256)))
    hashed = messages.withColumn(
        "content", F.coalesce(digest, F.col("message_id").cast("string").cast("binary"))
    )
    original_counts = (
        first_row_per_key(
            hashed, ["content", "device_id"], "enqueued_time", "message_id"
        )
        .groupBy(*shard_hour_keys)
        .count()
    )
    resent_count = F.col("messages") - F.zeroifnull("count")
    return hourly_stats.join(original_counts, ["shard", "hour_start"], "left").select(
        "shard",
        "hour_start",
        "deliveries",
        "messages",
        resent_count.alias("resent"),
        "body_bytes",
        "peak_minute",
    )


def compute_zero_fill_effect(messages: DataFrame) -> DataFrame:
    """Compare the mean of the reported values with the zero-filled mean, per sensor and measure."""

    def aggregate_fill_stats(value: Column) -> Column:
        missing = is_missing(value)
        finite = is_finite(value)
        return F.struct(
            F.count("*").alias("messages"),
            F.count_if(missing).alias("missing"),
            F.count_if(value == 0).alias("sent_zero"),
            F.count_if(~missing & ~finite).alias("infinite"),
            F.avg(F.when(finite, value)).alias("mean_sent"),
            F.avg(F.when(finite, value).when(missing, 0.0)).alias("mean_filled"),
        )

    def parse_and_deduplicate(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        parsed = drop_null_sensor_ids(parse_bodies(df, device_time=False))
        float_measures = (F.col(name).cast("float") for name in MEASURES)
        return group_ops.gather(
            parsed.select("message_id", "device_id", "sensor_id", *float_measures)
        ).distinct()

    return (
        apply_by_group_size(messages, ["device_id"], parse_and_deduplicate)
        .groupBy("sensor_id")
        .agg(*(aggregate_fill_stats(F.col(name)).alias(name) for name in MEASURES))
        .select(
            "sensor_id", stack_columns({name: name for name in MEASURES}, "measure")
        )
        .select("sensor_id", "measure", "value.*")
    )


def payload_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value types observed in payloads, declared or not, to detect schema drift."""
    return summarize_key_usage(Dataset(spark, data_dir).messages)


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare device time with arrival time per device, to detect faulty clocks and tune the allowed lateness."""
    return summarize_delays(Dataset(spark, data_dir).messages_to_decode)


def hub_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, bursts and duplicate deliveries per hub shard and hour, for ingestion capacity planning."""
    return summarize_throughput(Dataset(spark, data_dir).messages)


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much zero-filling missing values biases each sensor's means."""
    return compute_zero_fill_effect(Dataset(spark, data_dir).messages_to_decode)
