"""Readings table maintenance: merge and deduplicate incoming messages, and apply the retention policy."""

import logging
from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.clock import to_date, wall_time
from airgauge.operators.decode import decode, with_entry_uid
from airgauge.operators.readings import group_by_sensor_day, first_row_per_key
from airgauge.operators.scoring import pollutant_max_aggs, weather_mean_aggs
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import READINGS_SCHEMA
from airgauge.sources.scratch import work_folder
from airgauge.sources.tables import AppendTable, VersionedTable, new_commit_id

log = logging.getLogger(__name__)

_DAILY_AGGREGATE_FIELDS = {
    "readings": "bigint",
    **dict.fromkeys(("max_co", "max_o3", "max_no2", "max_so2"), "float"),
    "temp_avg": "double",
    "humidity_avg": "double",
}
DAILY_SUMMARY_SCHEMA = {
    "sensor_id": "string",
    "reading_date": "date",
    **_DAILY_AGGREGATE_FIELDS,
}


def merge_readings(table: AppendTable, readings: DataFrame) -> None:
    """Insert the earliest row for each ``entry_uid`` not yet in the table. Existing rows are never rewritten."""
    table.append_new(
        first_row_per_key(
            readings.select(*READINGS_SCHEMA), ["entry_uid"], "date_time"
        ),
        "entry_uid",
        new_commit_id(),
    )


def summarize_days(readings: DataFrame) -> DataFrame:
    """Compute the reading count, pollutant maxima and weather means per sensor and local date."""
    return group_by_sensor_day(readings, "date_time").agg(
        F.count("*").alias("readings"), *pollutant_max_aggs(), *weather_mean_aggs()
    )


def _count_rows_per_day(
    df: DataFrame, day_col: Column, count_expr: Column
) -> dict[date, int]:
    """Aggregate ``count_expr`` by day and collect the counts to the driver."""
    return dict(df.groupBy(day_col).agg(count_expr).collect())


def _filter_by_days(readings: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter readings to ``days``. The literal bounds let the scan skip files outside the date range."""
    bounds = wall_time(datetime.combine(min(days), time.min)), wall_time(
        datetime.combine(max(days), time.max)
    )
    return readings.filter(
        F.col("date_time").between(*bounds) & to_date("date_time").isin(*days)
    )


class TieredReadings:
    """Stores recent days as raw readings and older days as daily summaries, in two tables under ``base_dir``."""

    def __init__(self, base_dir: Folder):
        self.raw = VersionedTable(
            base_dir / "readings", READINGS_SCHEMA, by_day="date_time"
        )
        self.summaries = VersionedTable(
            base_dir / "day_summaries", DAILY_SUMMARY_SCHEMA, by_day="reading_date"
        )

    def expire(self, readings: DataFrame, keep_days: int = 2) -> None:
        """Retain raw ``readings`` for their latest date and the ``keep_days`` before it, and summarize older days.

        ``readings`` may be the raw table itself, with or without newer rows, but every day in it must be complete.
        Readings are append-only, so a day is written only if its reading count differs from that in its tier.
        Summaries are upserted first, so an interrupted or repeated run neither loses nor double-counts a day.
        Expired days are dropped from the raw table immediately; :meth:`expired_folders` lists what can be deleted.
        """
        day_col = to_date("date_time")
        count_expr = F.count("*")
        if not (input_counts := _count_rows_per_day(readings, day_col, count_expr)):
            return
        cutoff_date = max(input_counts) - timedelta(keep_days)
        summary_counts = _count_rows_per_day(
            self.summaries.read(), F.col("reading_date"), F.sum("readings")
        )
        if expired_days := [
            day
            for day in input_counts
            if day < cutoff_date and input_counts[day] != summary_counts.get(day)
        ]:
            summaries = summarize_days(_filter_by_days(readings, expired_days))
            self.summaries.upsert(
                summaries, ["sensor_id", "reading_date"], new_commit_id()
            )
        raw_counts = _count_rows_per_day(self.raw.read(), day_col, count_expr)
        if changed_days := [
            day
            for day in input_counts
            if day >= cutoff_date and input_counts[day] != raw_counts.get(day)
        ]:
            updates = _filter_by_days(readings.select(*READINGS_SCHEMA), changed_days)
            self.raw.merge(
                updates,
                lambda target, source: target.filter(~day_col.isin(changed_days)).union(
                    source
                ),
                new_commit_id(),
            )
        self.raw.keep_from(cutoff_date, new_commit_id())
        log.info("these folders are no longer needed: %s", self.expired_folders())

    def expired_folders(self) -> list[str]:
        """Return the superseded folders of both tiers, which an operator or a lifecycle rule can delete."""
        return self.raw.superseded_folders() + self.summaries.superseded_folders()

    def daily_view(self) -> DataFrame:
        """Return one row per sensor and day across both tiers. The summary tier takes precedence on overlap."""
        summaries, raw = self.summaries.read(), self.raw.read()
        if last_summary_date := summaries.agg(F.max("reading_date")).first()[0]:
            raw = raw.filter(to_date("date_time") > last_summary_date)
        summary_tier, raw_tier = (
            df.select(
                "sensor_id",
                "reading_date",
                F.lit(tier).alias("tier"),
                *_DAILY_AGGREGATE_FIELDS,
            )
            for tier, df in (("summary", summaries), ("raw", summarize_days(raw)))
        )
        return summary_tier.union(raw_tier)


def readings_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a deduplicated readings table and merge the hub's messages into it by ``entry_uid``."""
    dataset = Dataset(spark, data_dir)
    table = AppendTable(work_folder(spark, output) / "readings", READINGS_SCHEMA)
    merge_readings(table, dataset.readings)
    merge_readings(table, with_entry_uid(decode(dataset.messages_to_decode)))
    return table.read()


def readings_retention(
    spark: SparkSession, data_dir: str, output: str | None = None, keep_days: int = 2
) -> DataFrame:
    """Roll up expired raw readings into daily summaries and return the daily view across both tiers."""
    tiers = TieredReadings(work_folder(spark, output))
    tiers.expire(Dataset(spark, data_dir).readings, keep_days)
    return tiers.daily_view()
