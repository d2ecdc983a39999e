"""Access to the sensor network's tables, stored in one directory as ``NAME.parquet`` files or subdirectories."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from airgauge.functions.aqi import Band, AqiScheme
from airgauge.functions.clock import HOUR, MICROSECOND, truncate_datetime_to_hour
from airgauge.functions.measures import MeasurementLimits
from airgauge.sources import schemas
from airgauge.sources.folder import Folder
from airgauge.sources.hub import repartition_for_decoding
from airgauge.sources.tables import AppendTable

MAX_SETTINGS_ROWS = 1000


class Dataset:
    """Reads each table with its declared schema. The two settings tables are collected to build column expressions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def location(self, table: str) -> Folder:
        """Return the storage location of a table."""
        return self.folder / f"{table}.parquet"

    @cached_property
    def messages(self) -> DataFrame:
        """Raw messages from the hub."""
        return self._read("hub_messages", schemas.MESSAGES_SCHEMA)

    @cached_property
    def messages_to_decode(self) -> DataFrame:
        """Raw hub messages, repartitioned for jobs that parse every message body."""
        return repartition_for_decoding(
            self.messages, self.location("hub_messages").size()
        )

    @cached_property
    def readings(self) -> DataFrame:
        """Stored readings."""
        return self._read("iot_data", schemas.READINGS_SCHEMA)

    @cached_property
    def readings_table(self) -> AppendTable:
        """The readings table for time range queries, with partition pruning if it is partitioned by day."""
        return AppendTable(
            self.location("iot_data"), schemas.READINGS_SCHEMA, by_day="date_time"
        )

    def readings_up_to(self, hour: datetime | None, lookback_hours: int) -> DataFrame:
        """Return the readings for ``hour`` and the preceding ``lookback_hours``, or no rows if ``hour`` is None."""
        if hour is None:
            return schemas.empty_dataframe(self.spark, schemas.READINGS_SCHEMA)
        return self.readings_table.read_between(
            "date_time", hour - lookback_hours * HOUR - MICROSECOND, hour + HOUR
        )

    @cached_property
    def score_history(self) -> DataFrame:
        """Scores appended by previous scoring runs."""
        return self._read("processed_history", schemas.SCORE_HISTORY_SCHEMA)

    @cached_property
    def stations(self) -> DataFrame:
        """The device registry, one row per sensor."""
        return self._read("stations", schemas.STATIONS_SCHEMA)

    @cached_property
    def analyzer_hours(self) -> DataFrame:
        """Hourly concentrations from the reference analyzers co-located with some stations."""
        return self._read("analyzer_hours", schemas.ANALYZER_HOURS_SCHEMA)

    @cached_property
    def limits(self) -> MeasurementLimits:
        """The valid instrument range for each measure."""
        rows = self._settings("measure_limits", schemas.LIMITS_SCHEMA)
        return MeasurementLimits(
            {row.measure: (row.valid_min, row.valid_max) for row in rows}
        )

    def scheme(self, name: str = "legacy") -> AqiScheme:
        """Load the named scoring scheme from the bands table."""
        bands = [
            Band(*(row[field] for field in Band._fields))
            for row in self._bands
            if row.scheme == name
        ]
        if not bands:
            raise ValueError(f"aqi_bands has no scheme {name!r}")
        return AqiScheme(bands)

    @cached_property
    def latest_time(self) -> datetime | None:
        """The timestamp of the latest stored reading, or None if there are no readings."""
        return self.readings_table.latest()

    def current_hour(self, now: datetime | None = None) -> datetime | None:
        """Truncate the local time ``now`` to the hour, defaulting to the timestamp of the latest stored reading."""
        now = now or self.latest_time
        return now and truncate_datetime_to_hour(now)

    @cached_property
    def _bands(self) -> list[Row]:
        return self._settings("aqi_bands", schemas.BANDS_SCHEMA)

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            self.location(table).path, recursiveFileLookup=True
        )

    def _settings(self, table: str, schema: schemas.Schema) -> list[Row]:
        rows = self._read(table, schema).take(MAX_SETTINGS_ROWS + 1)
        if len(rows) > MAX_SETTINGS_ROWS:
            raise ValueError(
                f"{table} has more than {MAX_SETTINGS_ROWS} rows, too many for a settings table"
            )
        return rows
