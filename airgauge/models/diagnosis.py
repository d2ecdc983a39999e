"""Sensor diagnosis that uses per-channel evidence to distinguish faults from real local pollution.

=================== ==================================================================================
``silent``          a registered station has stopped reporting or has never reported
``dropout``         a previously working channel reports only zeros, nulls or error codes for hours
``frozen``          a channel repeats the same value for hours
``drift``           a channel shows a ramp or step change far above the network's typical variation
``local_pollution`` no fault, but hours well above the district level, corroborated by other channels
``healthy``         none of the above
=================== ==================================================================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.clock import HOUR, truncate_to_hour, wall_time, whole_periods
from airgauge.functions.columns import alias_columns, case_when
from airgauge.functions.measures import MEASURES, POLLUTANTS, MeasurementLimits
from airgauge.models.fault_evidence import compute_channel_evidence
from airgauge.operators.decode import decode
from airgauge.operators.groups import compute_running_totals
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

MIN_SILENT_HOURS = 12

# A change counts as drift if it explains most of the variance in a channel's daily levels, is several times
# the network's median scatter for that pollutant, and is at least about 10% of the level.
MIN_DRIFT_FIT = 0.8
DRIFT_SCATTER_MULTIPLIER = 6
MIN_DRIFT = 0.1


def _fault_struct(
    ongoing: Column | bool,
    severity: Column,
    diagnosis: Column | str,
    measure: Column,
    onset: Column,
) -> Column:
    """Build a fault struct whose field order sets its priority: ongoing faults first, then most hours affected."""
    sort_fields = {"ongoing": F.lit(ongoing), "severity": severity.cast("double")}
    return F.struct(
        *alias_columns(
            {
                **sort_fields,
                "diagnosis": F.lit(diagnosis),
                "measure": measure,
                "onset": onset,
            }
        )
    )


def _drift_threshold(evidence_df: DataFrame) -> Column:
    measure = F.col("measure")
    median_scatter_df = evidence_df.agg(
        *(
            F.percentile_approx(F.when(measure == name, F.col("scatter")), 0.5)
            for name in POLLUTANTS
        )
    )
    return case_when(
        (measure == name, max(DRIFT_SCATTER_MULTIPLIER * (scatter or 0), MIN_DRIFT))
        for name, scatter in zip(POLLUTANTS, median_scatter_df.first())
    )


def _most_severe_channel_faults(evidence_df: DataFrame) -> DataFrame:
    """Return the most severe channel fault per sensor.

    Only the largest drift is considered, since a drifting channel causes smaller, opposite residuals in the others.
    """
    measure = F.col("measure")
    broken_run = F.col("broken")
    change = F.col("change")
    run_fault = _fault_struct(
        ongoing=broken_run.ongoing,
        severity=broken_run.hours,
        diagnosis=broken_run.symptom,
        measure=measure,
        onset=broken_run.onset,
    )
    drift_severity = whole_periods(
        F.col("last_hour") + HOUR - change.onset, HOUR
    ) * F.least(change.size, F.lit(1))
    drift_fault = _fault_struct(
        ongoing=True,
        severity=drift_severity,
        diagnosis="drift",
        measure=measure,
        onset=change.onset,
    )
    is_drifting = (change.fit >= MIN_DRIFT_FIT) & (
        change.size >= _drift_threshold(evidence_df)
    )
    worst_fault = F.greatest(
        F.max(F.when(broken_run.isNotNull(), run_fault)),
        F.max_by(drift_fault, F.when(is_drifting, change.size)),
    )
    return evidence_df.groupBy("sensor_id").agg(
        worst_fault.alias("fault"),
        F.max("polluted_hours").alias("local_pollution_hours"),
        F.max("last_hour").alias("last_hour"),
    )


def _silence_fault(evidence_df: DataFrame) -> Column:
    """Build the ``silent`` fault for registered stations that are not reporting.

    If a station has never reported, the onset is its installation or the start of the data, whichever is later.
    """
    earliest_hour, latest_hour = map(
        wall_time, evidence_df.agg(F.min("first_hour"), F.max("last_hour")).first()
    )
    onset = F.coalesce(
        F.col("last_hour") + HOUR,
        F.greatest(truncate_to_hour("installed_at"), earliest_hour),
    )
    silent_hours = whole_periods(latest_hour + HOUR - onset, HOUR)
    fault = _fault_struct(
        ongoing=True,
        severity=silent_hours,
        diagnosis="silent",
        measure=F.lit(None).cast("string"),
        onset=onset,
    )
    return F.when(F.col("registered") & (silent_hours >= MIN_SILENT_HOURS), fault)


def diagnose(
    readings: DataFrame, stations: DataFrame, limits: MeasurementLimits
) -> DataFrame:
    """Return one row per registered or reporting sensor with its ``diagnosis``.

    Faults include the ``measure``, the ``onset``, an ``ongoing`` flag and a ``severity`` in hours of affected
    data. ``visit_rank`` ranks the faulty sensors from 1, with ongoing faults first.
    """
    evidence_df = materialize(compute_channel_evidence(readings, stations, limits))
    registry_df = stations.select(
        "sensor_id", "district", "installed_at", F.lit(True).alias("registered")
    )
    no_fault_diagnosis = F.when(
        F.col("local_pollution_hours") > 0, "local_pollution"
    ).otherwise("healthy")
    diagnoses_df = materialize(
        _most_severe_channel_faults(evidence_df)
        .join(registry_df, "sensor_id", "full")
        .withColumn("fault", F.greatest("fault", _silence_fault(evidence_df)))
        .select(
            "sensor_id",
            "district",
            F.coalesce("fault.diagnosis", no_fault_diagnosis).alias("diagnosis"),
            *(
                f"fault.{field}"
                for field in ("measure", "onset", "ongoing", "severity")
            ),
            F.zeroifnull("local_pollution_hours").alias("local_pollution_hours"),
            F.isnotnull("fault").alias("is_faulty"),
        )
    )
    priority_order = [F.desc("ongoing"), F.desc("severity"), "sensor_id"]
    ranked_df = compute_running_totals(
        diagnoses_df.filter("is_faulty"),
        ["is_faulty"],
        priority_order,
        visit_rank=F.lit(1),
    )
    return ranked_df.unionByName(
        diagnoses_df.filter(~F.col("is_faulty")), allowMissingColumns=True
    ).drop("is_faulty")


def sensor_fault_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each sensor from stored and incoming readings, estimate fault onsets and rank maintenance visits."""
    dataset = Dataset(spark, data_dir)
    columns = ["sensor_id", "date_time", *MEASURES.values()]
    readings = dataset.readings.select(columns).union(
        decode(dataset.messages_to_decode).select(columns)
    )
    return diagnose(readings, dataset.stations, dataset.limits)
