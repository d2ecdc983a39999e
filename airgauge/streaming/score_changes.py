"""Per-message provisional scores, exposed as a live view and a change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.aqi import AqiScheme, overall_aqi
from airgauge.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    MICROSECOND,
    truncate_to_hour,
    wall_time,
)
from airgauge.functions.measures import POLLUTANTS
from airgauge.operators.decode import decode
from airgauge.operators.groups import GroupOperations, apply_by_group_size
from airgauge.operators.readings import drop_null_sensor_ids
from airgauge.operators.scoring import (
    LOOKBACK_HOURS,
    PEAK_TOTALS_SCHEMA,
    peak_before_hour,
    peak_aggs,
    with_hour_no,
)
from airgauge.session import open_files
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import to_ddl
from airgauge.sources.scratch import materialize, materialize_with_subset, work_folder
from airgauge.sources.tables import AppendTable, Table, VersionedTable
from airgauge.streaming.deliveries import DeduplicatingJob
from airgauge.streaming.job import replay_log

_SCORES_SCHEMA = dict.fromkeys(("co_aqi", "so2_aqi", "no2_aqi", "o3_aqi"), "int")
_SENSOR_HOUR_SCHEMA = {"sensor_id": "string", "hour_start": "timestamp_ntz"}

SCORE_CHANGES_SCHEMA = {
    "message_id": "bigint",
    "sensor_id": "string",
    "date_time": "timestamp_ntz",
    "hour_start": "timestamp_ntz",
    **_SCORES_SCHEMA,
    "general_aqi": "int",
}

# State per sensor and hour: the running peaks, and the scores as of the ``latest`` message.
_OPEN_HOURS_SCHEMA = {
    **_SENSOR_HOUR_SCHEMA,
    **PEAK_TOTALS_SCHEMA,
    "latest": f"struct<date_time timestamp_ntz, message_id bigint, scores struct<{to_ddl(_SCORES_SCHEMA)}>>",
}

# Changes are sorted by day before writing only when a backlog spans more than this many days.
_OPEN_DAYS = 31


def _build_carryover_rows(state_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Build one synthetic reading per sensor and hour that summarizes earlier hours and previous batches.

    The row has no timestamp. Its ``count`` is the number of readings in the hour, including the synthetic one.
    """
    running_peaks = {
        column: F.col(f"max_{name.lower()}") for name, column in POLLUTANTS.items()
    }
    totals = readings.groupBy(*_SENSOR_HOUR_SCHEMA).agg(
        *peak_aggs(), F.count("*").alias("count")
    )
    combined_df = state_df.withColumns(running_peaks).unionByName(totals, True)
    max_aggs = (
        F.max(name).alias(name)
        for name in (*PEAK_TOTALS_SCHEMA, *running_peaks, "latest")
    )
    hourly_df = combined_df.groupBy(*_SENSOR_HOUR_SCHEMA).agg(
        *max_aggs, (F.zeroifnull(F.sum("count")) + 1).alias("count")
    )
    lookback_peaks = {
        f"data_{name}": F.greatest(f"data_{name}", peak_before_hour(name))
        for name in ("co", "o3")
    }
    return (
        with_hour_no(hourly_df)
        .withColumns(lookback_peaks)
        .select(*_SENSOR_HOUR_SCHEMA, *running_peaks, "latest", "count")
    )


def compute_provisional_scores(
    messages: DataFrame,
    stored_df: DataFrame,
    state_df: DataFrame,
    scheme: AqiScheme,
    first_hour: datetime = datetime.min,
) -> DataFrame:
    """Return the state after (``latest``) and before (``previous``) each message with a non-null sensor ID.

    Scores use running maxima per sensor and hour, with stored readings ordered before messages of the same timestamp.
    Hours before ``first_hour``, the hour of the earliest message, contribute only their peaks.
    """
    order_cols = ["date_time", "message_id"]
    value_cols = list(POLLUTANTS.values())

    def score_timeline(timeline: DataFrame, group_ops: GroupOperations) -> DataFrame:
        prior_peaks = group_ops.with_earlier_maxima(
            timeline,
            order_cols,
            **{f"{name}_before": F.col(name) for name in value_cols},
        )
        with_state = prior_peaks.filter("message_id IS NOT NULL OR latest IS NOT NULL")
        peaks = with_state.withColumns(
            {name: F.greatest(name, f"{name}_before") for name in value_cols}
        )
        state = F.when(
            F.isnotnull("message_id"),
            F.struct(*order_cols, F.struct(*_SCORES_SCHEMA).alias("scores")),
        )
        scored_df = peaks.withColumns(scheme.scores(POLLUTANTS)).withColumn(
            "latest", F.coalesce(state, "latest")
        )
        states = scored_df.select(*_SENSOR_HOUR_SCHEMA, *order_cols, "latest")
        return group_ops.with_earlier_maxima(
            states, order_cols, previous=F.col("latest")
        ).filter("message_id IS NOT NULL")

    stored_df = stored_df.select(
        "sensor_id",
        "date_time",
        truncate_to_hour("date_time").alias("hour_start"),
        *value_cols,
    )
    readings = (
        drop_null_sensor_ids(messages)
        .drop("enqueued_time")
        .unionByName(materialize(drop_null_sensor_ids(stored_df)), True)
    )
    is_scored = F.col("hour_start") >= wall_time(first_hour)
    carryover_df = materialize(
        _build_carryover_rows(drop_null_sensor_ids(state_df), readings).filter(
            is_scored
        )
    )
    timeline = readings.filter(is_scored).unionByName(carryover_df.drop("count"), True)
    return apply_by_group_size(
        timeline, list(_SENSOR_HOUR_SCHEMA), score_timeline, counts=carryover_df
    )


class ScoreChanges(DeduplicatingJob):
    """Rescores a sensor on every message, appending each hour's first scores and any later change to ``changes``.

    The lookback window includes rows from ``stored``, which is re-read for every batch. The job keeps one state row
    per sensor and hour until that hour leaves the lookback window.
    """

    def __init__(
        self, home: Folder, stored: Table, scheme: AqiScheme, zone: str = LOCAL_ZONE
    ):
        super().__init__(home)
        self.changes = AppendTable(
            home / "score_changes",
            SCORE_CHANGES_SCHEMA,
            by_day="date_time",
            gathers_days=False,
        )
        self.stored = stored
        self.scheme = scheme
        self.zone = zone
        self.open_hours = VersionedTable(home / "open_hours", _OPEN_HOURS_SCHEMA)

    def plan(self, messages: DataFrame) -> DataFrame:
        readings = decode(messages, self.zone).withColumn(
            "hour_start", truncate_to_hour("date_time")
        )
        return readings.select(
            "message_id",
            "enqueued_time",
            "date_time",
            *_SENSOR_HOUR_SCHEMA,
            *POLLUTANTS.values(),
        )

    def advance(self, messages: DataFrame, clock: datetime, commit: str) -> None:
        first_hour, last_hour, last_time = messages.agg(
            F.min("hour_start"), F.max("hour_start"), F.max("date_time")
        ).first()
        stored_df = self.stored.read_between(
            "date_time", first_hour - LOOKBACK_HOURS * HOUR, last_time + MICROSECOND
        )
        state_df = self.open_hours.read()
        scored_df = compute_provisional_scores(
            messages, stored_df, state_df, self.scheme, first_hour
        )
        is_change = ~F.col("latest.scores").eqNullSafe(F.col("previous.scores"))
        in_lookback = F.col("hour_start") >= wall_time(
            last_hour - LOOKBACK_HOURS * HOUR
        )
        updates_df = scored_df.filter(is_change | in_lookback).select(
            *_SENSOR_HOUR_SCHEMA, "latest", is_change.alias("is_change")
        )
        states, recent_states = materialize_with_subset(updates_df, in_lookback)
        changes_df = states.filter("is_change").select(
            *_SENSOR_HOUR_SCHEMA, "latest.*", "latest.scores.*"
        )
        with open_files(changes_df.sparkSession, _OPEN_DAYS):
            self.changes.append(
                changes_df.withColumn("general_aqi", overall_aqi()), commit
            )

        peaks = messages.groupBy(*_SENSOR_HOUR_SCHEMA).agg(*peak_aggs())
        combined_df = state_df.unionByName(peaks, True).unionByName(
            recent_states.drop("is_change"), True
        )
        max_aggs = (F.max(name).alias(name) for name in (*PEAK_TOTALS_SCHEMA, "latest"))
        self.open_hours.replace(
            combined_df.filter(in_lookback)
            .groupBy(*_SENSOR_HOUR_SCHEMA)
            .agg(*max_aggs),
            commit,
        )

    def view(self) -> DataFrame:
        """Return the latest scores for each sensor that reported in the hour of the most recent message."""
        state_df = self.open_hours.read()
        current_df = drop_null_sensor_ids(state_df).filter(
            F.col("hour_start")
            == wall_time(state_df.agg(F.max("hour_start")).first()[0])
        )
        scores = current_df.select(
            *_SENSOR_HOUR_SCHEMA, "latest.date_time", "latest.scores.*"
        )
        return scores.withColumn("general_aqi", overall_aqi())


def stream_live_score_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Maintain a live view of the current hour's scores and return the log of each sensor's score changes."""
    dataset = Dataset(spark, data_dir)
    job = ScoreChanges(
        work_folder(spark, output), dataset.readings_table, dataset.scheme()
    )
    replay_log(dataset, job, slices)
    return job.changes.read()
