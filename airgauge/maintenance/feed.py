"""Export the public feed as one JSON document per station."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.aqi import AqiScheme
from airgauge.functions.clock import HOUR, period_index, utc_now, wall_time
from airgauge.operators.scoring import (
    LOOKBACK_HOURS,
    compute_hourly_aqi,
    filter_to_lookback,
)
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import conform_to_schema, to_ddl
from airgauge.sources.scratch import work_folder

FEED_HOURS = 24

_HOURS_NEEDED = FEED_HOURS - 1 + LOOKBACK_HOURS

FEED_SCHEMA = {
    "sensor_id": "string",
    "district": "string",
    "latitude": "double",
    "longitude": "double",
    "as_of": "timestamp_ntz",
    "current_aqi": "int",
    "aqi_24h": "array<int>",
}


def publish_feed(documents: DataFrame, base_dir: Folder) -> Folder:
    """Write JSON Lines to a staging directory, then move the completed export to the fixed path ``base_dir/feed``.

    The previous export is archived in ``base_dir/earlier_feeds`` for an operator or a lifecycle rule to expire.
    """
    staging_dir = base_dir.new_staging()
    feed_dir = base_dir / "feed"
    conform_to_schema(documents, FEED_SCHEMA).write.json(
        staging_dir.path, ignoreNullFields=False
    )
    if feed_dir.exists():
        (base_dir / "earlier_feeds").publish(
            feed_dir, f"until-{utc_now():%Y%m%dT%H%M%S%f}"
        )
    base_dir.publish(staging_dir, "feed")
    return feed_dir


def build_station_documents(
    stations: DataFrame, readings: DataFrame, as_of: datetime | None, scheme: AqiScheme
) -> DataFrame:
    """Return each station with its 24 hourly AQI values up to ``as_of``, scanning only the required hours."""
    recent_readings = filter_to_lookback(readings, as_of, _HOURS_NEEDED)
    aqi_series = (
        compute_hourly_aqi(recent_readings, scheme)
        .withColumn("age", period_index(wall_time(as_of), HOUR) - F.col("hour_no"))
        .filter(F.col("age") < FEED_HOURS)
        .groupBy("sensor_id")
        .agg(
            F.min_by("aqi", "age").alias("current_aqi"),
            F.map_from_entries(F.collect_list(F.struct("age", "aqi"))).alias("by_age"),
        )
    )
    ages_desc = F.sequence(F.lit(FEED_HOURS - 1).cast("bigint"), F.lit(0))
    aqi_24h = F.transform(ages_desc, lambda age: F.try_element_at("by_age", age))
    documents = stations.join(aqi_series, "sensor_id", "left").withColumns(
        {"as_of": wall_time(as_of), "aqi_24h": aqi_24h}
    )
    return documents.select(*FEED_SCHEMA)


def station_feed_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each station's location, current AQI and 24-hour history as JSON Lines, and read the export back."""
    dataset = Dataset(spark, data_dir)
    as_of = dataset.current_hour()
    documents = build_station_documents(
        dataset.stations,
        dataset.readings_up_to(as_of, _HOURS_NEEDED),
        as_of,
        dataset.scheme(),
    )
    return spark.read.json(
        publish_feed(documents, work_folder(spark, output)).path, to_ddl(FEED_SCHEMA)
    )
