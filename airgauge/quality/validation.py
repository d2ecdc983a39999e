"""Data quality validation: flag every stored pollutant value and compute hourly scores from the valid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.aqi import SCORE_COLUMNS, AqiScheme
from airgauge.functions.clock import to_date
from airgauge.functions.columns import alias_columns, any_of, stack_columns, sum_columns
from airgauge.functions.measures import POLLUTANTS, MeasurementLimits
from airgauge.operators.readings import READING_KEYS, group_by_sensor_hour
from airgauge.operators.scoring import (
    PEAK_TOTALS_SCHEMA,
    SCORED_MAX_COLUMNS,
    is_after_hour_start,
    peak_aggs,
    with_lookback,
)
from airgauge.operators.skew import count_hot_keys, lookup_join
from airgauge.quality.channels import (
    find_frozen_runs,
    is_spike,
    with_daily_stats,
    with_sensor_day,
)
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import READINGS_SCHEMA
from airgauge.sources.scratch import (
    materialize,
    materialize_with_subset,
    short_lived_scratch,
    work_folder,
)
from airgauge.sources.tables import VersionedTable, new_commit_id

FLAGS = ("missing", "out_of_range", "stuck", "spike", "kept")

REJECTED_VALUES_SCHEMA = {
    **{name: READINGS_SCHEMA[name] for name in READING_KEYS},
    "pollutant": "string",
    "value": "float",
    "flag": "string",
}
VALIDATED_HOURS_SCHEMA = {
    "sensor_id": "string",
    "hour_start": "timestamp_ntz",
    **dict.fromkeys(FLAGS, "bigint"),
    **dict.fromkeys(
        ("raw_aqi", "co_aqi", "so2_aqi", "no2_aqi", "o3_aqi", "validated_aqi"), "int"
    ),
}


def _sort_key(time_col: str, uid_col: str) -> Column:
    """Build the key that orders readings within a sensor's time series."""
    return F.struct(F.col(time_col).alias("time"), F.col(uid_col).alias("uid"))


def _frozen_runs_by_day(
    readings: DataFrame, limits: MeasurementLimits, sensor_counts: DataFrame
) -> DataFrame:
    """Collect the frozen ``runs`` that overlap each sensor and ``day``. Runs last hours, so the arrays stay small."""
    bounds = (
        _sort_key(f"{bound}_time", f"{bound}_uid").alias(bound)
        for bound in ("first", "last")
    )
    days = F.explode(F.sequence(to_date("first_time"), to_date("last_time"))).alias(
        "day"
    )
    frozen_runs = find_frozen_runs(
        readings, limits, POLLUTANTS, sensor_counts=sensor_counts
    )
    daily_runs = frozen_runs.select(
        "sensor_id", days, F.struct("measure", *bounds).alias("run")
    )
    return daily_runs.groupBy("sensor_id", "day").agg(
        F.collect_list("run").alias("runs")
    )


def flag_values(readings: DataFrame, limits: MeasurementLimits) -> DataFrame:
    """Deduplicate readings, drop null sensor IDs and set ``<pollutant>_flag`` to the first match in :data:`FLAGS`."""
    sort_key = _sort_key("date_time", "entry_uid")

    def build_flag(name: str, column: str) -> Column:
        is_stuck = F.exists(
            "runs",
            lambda run: (run.measure == name)
            & sort_key.between(run["first"], run["last"]),
        )
        return (
            F.when(F.zeroifnull(column) == 0, "missing")
            .when(~limits.within(name, column), "out_of_range")
            .when(is_stuck, "stuck")
            .when(is_spike(column), "spike")
            .otherwise("kept")
        )

    sensor_counts, day_counts = count_hot_keys(
        with_sensor_day(readings), "sensor_id", "day"
    )
    frozen_runs = materialize(_frozen_runs_by_day(readings, limits, sensor_counts))
    readings_with_stats = with_daily_stats(
        readings.select(*READINGS_SCHEMA), day_counts=day_counts
    )
    joined = lookup_join(readings_with_stats, frozen_runs, ["sensor_id", "day"], "left")
    return joined.select(
        *READINGS_SCHEMA,
        *(
            build_flag(name, column).alias(f"{name}_flag")
            for name, column in POLLUTANTS.items()
        ),
    )


def _valid_value(pollutant: str) -> Column:
    return F.when(F.col(f"{pollutant}_flag") == "kept", F.col(POLLUTANTS[pollutant]))


def aggregate_validated_hours(flagged: DataFrame, scheme: AqiScheme) -> DataFrame:
    """Compute flag counts, the raw AQI and the scores from valid values only, per sensor-hour."""
    flag_counts = (
        sum_columns(
            F.count_if(F.col(f"{name}_flag") == flag) for name in POLLUTANTS
        ).alias(flag)
        for flag in FLAGS
    )
    valid_aggs = {
        f"kept_max_{name.lower()}": F.max(_valid_value(name)) for name in POLLUTANTS
    }
    valid_aggs |= {
        f"kept_inner_{name.lower()}": F.max(
            F.when(is_after_hour_start(), _valid_value(name))
        )
        for name in ("CO", "O3")
    }
    raw_hourly = with_lookback(
        group_by_sensor_hour(flagged).agg(
            *flag_counts, *peak_aggs(), *alias_columns(valid_aggs)
        )
    )
    raw_hourly = raw_hourly.withColumn("raw_aqi", scheme.aqi(SCORED_MAX_COLUMNS))
    valid_hourly = with_lookback(
        raw_hourly.withColumns(
            {name: F.col(f"kept_{name}") for name in PEAK_TOTALS_SCHEMA}
        )
    )
    scores = {
        SCORE_COLUMNS[name]: F.when(F.isnotnull(peak), scheme.score(name, peak))
        for name, peak in SCORED_MAX_COLUMNS.items()
    }
    return valid_hourly.withColumns(scores).withColumn(
        "validated_aqi", F.greatest(*scores)
    )


class ValidatedTables:
    """The output tables under ``base_dir``: ``readings`` (valid values only), ``rejected`` values and ``hours``."""

    def __init__(self, base_dir: Folder):
        self.readings = VersionedTable(
            base_dir / "validated_readings", READINGS_SCHEMA, by_day="date_time"
        )
        self.rejected = VersionedTable(
            base_dir / "rejected_values", REJECTED_VALUES_SCHEMA, by_day="date_time"
        )
        self.hours = VersionedTable(
            base_dir / "validated_hours", VALIDATED_HOURS_SCHEMA, by_day="hour_start"
        )

    @short_lived_scratch()
    def rebuild(
        self, readings: DataFrame, limits: MeasurementLimits, scheme: AqiScheme
    ) -> None:
        """Fully overwrite each table, so an interrupted run can simply be retried."""
        has_rejected = any_of(F.col(f"{name}_flag") != "kept" for name in POLLUTANTS)
        commit_id = new_commit_id()
        flagged, invalid = materialize_with_subset(
            flag_values(readings, limits), has_rejected
        )
        self.readings.replace(
            flagged.withColumns(
                {column: _valid_value(name) for name, column in POLLUTANTS.items()}
            ),
            commit_id,
        )
        structs = {
            name: F.struct(
                F.col(column).alias("value"), F.col(f"{name}_flag").alias("flag")
            )
            for name, column in POLLUTANTS.items()
        }
        values = invalid.select(
            *READING_KEYS, stack_columns(structs, "pollutant")
        ).select(*READING_KEYS, "pollutant", "value.*")
        self.rejected.replace(values.filter(F.col("flag") != "kept"), commit_id)
        self.hours.replace(aggregate_validated_hours(flagged, scheme), commit_id)


def validated_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reject missing, out-of-range, stuck and spike values, and score every hour from the remaining values."""
    dataset = Dataset(spark, data_dir)
    tables = ValidatedTables(work_folder(spark, output))
    tables.rebuild(dataset.readings, dataset.limits, dataset.scheme())
    return tables.hours.read()
