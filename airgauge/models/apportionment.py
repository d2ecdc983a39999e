"""Pollution source apportionment using non-negative matrix factorisation.

Pollutants are scaled by their network mean. A source's *signature* holds its proportions of the four pollutants
and sums to 1. Each sensor-hour is modelled as a non-negative linear combination of the signatures.

Four sources are not identifiable from four pollutants alone, since any signatures that enclose the observed mixes fit
them. Where the data allows, a source is therefore *anchored*: its signature is fixed to the excess over background at
its characteristic site type or time of day. The other signatures are fitted to the remainder. They depend only on the
observed mixes, so Spark aggregates all sensor-hours into a histogram of mixes with a fixed number of bins.
"""

from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.columns import stack_columns, sum_columns
from airgauge.functions.measures import POLLUTANTS
from airgauge.operators.readings import hourly_means
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

# Approximate proportions of CO, O3, NO2 and SO2. They initialise the fit and determine the source labels.
INITIAL_SIGNATURES = {
    "traffic": (0.40, 0.00, 0.55, 0.05),
    "industry": (0.05, 0.00, 0.10, 0.85),
    "smoke": (0.85, 0.05, 0.10, 0.00),
    "photochemical": (0.05, 0.85, 0.10, 0.00),
}

# Bins per pollutant share, which limits the histogram to 41**3 bins in total.
MIX_BINS = 40

RUSH_HOURS = (6, 7, 8, 9, 16, 17, 18, 19)
SUNNY_HOURS = (11, 12, 13, 14, 15)
NIGHT_HOURS = (23, 0, 1, 2, 3)

# Anchoring thresholds: sensor-hours in each contrast group, and main pollutant excess in multiples of the network mean.
MIN_ANCHOR_HOURS = 48
MIN_ANCHOR_EXCESS = 0.2

_MAX_ANCHOR_LEVEL = 5
_ITERATIONS = 30
_PRIOR_WEIGHT = 0.02
_SMALL_RESIDUAL = 0.05
_POLLUTANT_COLUMNS = list(POLLUTANTS.values())


def solve_nnls(levels: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares per row by enumerating source subsets. NaN marks a missing level."""
    amounts = np.zeros((len(levels), len(signatures)))
    masks, row_mask_ids = np.unique(~np.isnan(levels), axis=0, return_inverse=True)
    for mask_id, mask in enumerate(masks):
        rows = np.flatnonzero(row_mask_ids.ravel() == mask_id)
        observed = levels[np.ix_(rows, mask)]
        best_scores = np.zeros(len(rows))
        # A source cannot be identified when its dominant pollutant is missing.
        candidates = [
            source
            for source, signature in enumerate(signatures)
            if mask[signature.argmax()]
        ]
        for active_set in (
            subset
            for size in range(1, len(candidates) + 1)
            for subset in combinations(candidates, size)
        ):
            basis = signatures[np.ix_(active_set, mask)]
            solution = np.zeros((len(rows), len(signatures)))
            solution[:, active_set] = observed @ np.linalg.pinv(basis)
            scores = ((solution @ signatures[:, mask]) * observed).sum(axis=1)
            improved = (solution >= 0).all(axis=1) & (
                scores > best_scores * (1 + 1e-12)
            )
            amounts[rows[improved]], best_scores[improved] = (
                solution[improved],
                scores[improved],
            )
    return amounts


def build_mix_histogram(scaled_df: DataFrame) -> np.ndarray:
    """Bin complete sensor-hours by pollutant mix and return the summed levels per bin."""
    total = sum_columns(_POLLUTANT_COLUMNS)
    bins = scaled_df.where(total > 0).groupBy(
        *(F.floor(MIX_BINS * F.col(name) / total) for name in _POLLUTANT_COLUMNS[1:])
    )
    histogram_df = bins.agg(
        *(F.sum(name).alias(name) for name in _POLLUTANT_COLUMNS)
    ).select(*_POLLUTANT_COLUMNS)
    return np.array(sorted(histogram_df.collect())).reshape(-1, len(_POLLUTANT_COLUMNS))


def _contrast_conditions() -> dict[str, tuple[Column, Column]]:
    """Return the (exposed, background) sensor-hour filters for each source that can be anchored."""
    site_type = F.col("site_type")
    hour = F.hour("hour_start")
    is_background = site_type.isin("urban", "rural")
    is_rush_hour = hour.isin(*RUSH_HOURS)
    return {
        "traffic": (
            (site_type == "traffic") & is_rush_hour,
            is_background & is_rush_hour,
        ),
        "industry": (
            (site_type == "industrial") & ~is_rush_hour,
            is_background & ~is_rush_hour,
        ),
        "photochemical": (
            is_background & hour.isin(*SUNNY_HOURS),
            is_background & hour.isin(*NIGHT_HOURS),
        ),
    }


def estimate_anchored_signatures(scaled_df: DataFrame) -> dict[str, np.ndarray]:
    """Estimate signatures from the excess over background, capping levels to limit the effect of plumes and spikes."""

    def capped_means(condition: Column) -> Column:
        capped = (
            F.when(
                condition & F.isnotnull(name), F.least(name, F.lit(_MAX_ANCHOR_LEVEL))
            )
            for name in _POLLUTANT_COLUMNS
        )
        means = F.array(*(F.zeroifnull(F.avg(level)) for level in capped))
        return F.when(F.count_if(condition) >= MIN_ANCHOR_HOURS, means)

    means_df = scaled_df.agg(
        *(
            F.array(*map(capped_means, conditions)).alias(source)
            for source, conditions in _contrast_conditions().items()
        )
    )
    signatures = {}
    for source, (exposed, background) in means_df.first().asDict().items():
        if exposed and background:
            excess = np.maximum(np.subtract(exposed, background), 0)
            if excess[np.argmax(INITIAL_SIGNATURES[source])] >= MIN_ANCHOR_EXCESS:
                signatures[source] = excess / excess.sum()
    return signatures


def fit_signatures(
    histogram: np.ndarray, anchored: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Fit signatures by alternating least squares, weighting each histogram bin by its total pollution.

    The ``anchored`` signatures are held fixed. The others are weakly regularised toward the mixes in which their source
    is strong, which selects the tightest set that encloses the mixes. Bins with large residuals are downweighted so
    that an unknown source does not bias the known ones.
    """
    signatures = np.array(
        [anchored.get(name, initial) for name, initial in INITIAL_SIGNATURES.items()]
    )
    mixes = histogram / histogram.sum(axis=1, keepdims=True)
    totals = histogram.sum(axis=1)
    for _ in range(_ITERATIONS):
        amounts = solve_nnls(mixes, signatures)
        weights = totals / np.maximum(
            np.abs(mixes - amounts @ signatures).sum(axis=1), _SMALL_RESIDUAL
        )
        anchor_residuals = (
            mixes
            - (amounts * [name in anchored for name in INITIAL_SIGNATURES]) @ signatures
        )
        for source, (name, amount) in enumerate(zip(INITIAL_SIGNATURES, amounts.T)):
            if name not in anchored and (sum_squares := weights @ amount**2):
                refit = (
                    signatures[source]
                    + (weights * amount) @ (mixes - amounts @ signatures) / sum_squares
                )
                prior = np.average(
                    anchor_residuals,
                    axis=0,
                    weights=weights * (amount / amount.max()) ** 4,
                )
                regularized = np.maximum(
                    (1 - _PRIOR_WEIGHT) * refit + _PRIOR_WEIGHT * prior, 0
                )
                signatures[source] = regularized / regularized.sum()
    return signatures


def apportion_sources(hourly_df: DataFrame) -> DataFrame:
    """Return one row per sensor-hour and ``source``, given hourly mean pollutant levels and ``site_type``.

    ``share`` is the source's fraction of the hour's explained pollution, and ``co`` to ``so2`` are its
    contributions in the original units. ``signature_co`` to ``signature_so2`` hold its signature.
    ``residual`` is the absolute reconstruction error of all sources combined, relative to the hour's levels.
    """
    hourly_df = materialize(hourly_df.where(F.greatest(*_POLLUTANT_COLUMNS) > 0))
    means = [
        mean or 1.0
        for mean in hourly_df.agg(
            *(F.avg(F.abs(name)) for name in _POLLUTANT_COLUMNS)
        ).first()
    ]
    scaled_columns = {
        name: F.when(F.col(name) < 0, 0).otherwise(F.col(name)) / mean
        for name, mean in zip(_POLLUTANT_COLUMNS, means)
    }
    scaled_df = hourly_df.withColumns(scaled_columns)
    signatures = fit_signatures(
        build_mix_histogram(scaled_df), estimate_anchored_signatures(scaled_df)
    )

    @F.pandas_udf(
        ", ".join(f"{source} double" for source in (*INITIAL_SIGNATURES, "residual"))
    )
    def estimate_amounts(batch: pd.DataFrame) -> pd.DataFrame:
        levels = batch.to_numpy(float)
        amounts = solve_nnls(levels, signatures)
        residual = np.nansum(np.abs(levels - amounts @ signatures), axis=1) / np.nansum(
            levels, axis=1
        )
        return pd.DataFrame(amounts, columns=list(INITIAL_SIGNATURES)).assign(
            residual=residual
        )

    def signature_component(index: int) -> Column:
        return F.map_from_arrays(
            F.lit(list(INITIAL_SIGNATURES)), F.lit(signatures[:, index].tolist())
        )[F.col("source")]

    components = {
        name.lower(): signature_component(index)
        for index, name in enumerate(POLLUTANTS)
    }
    passthrough_columns = [
        column for column in hourly_df.columns if column not in _POLLUTANT_COLUMNS
    ]
    return (
        scaled_df.select(
            *passthrough_columns,
            estimate_amounts(F.struct(*_POLLUTANT_COLUMNS)).alias("amounts"),
        )
        .select(*passthrough_columns, "amounts.*")
        .withColumn("explained", sum_columns(INITIAL_SIGNATURES))
        .select(
            *passthrough_columns,
            "explained",
            "residual",
            stack_columns({name: name for name in INITIAL_SIGNATURES}, "source"),
        )
        .select(
            *passthrough_columns,
            "source",
            F.try_divide("value", "explained").alias("share"),
            *(
                (F.col("value") * component * mean).alias(name)
                for (name, component), mean in zip(components.items(), means)
            ),
            *(
                component.alias(f"signature_{name}")
                for name, component in components.items()
            ),
            "residual",
        )
    )


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each sensor-hour's pollution to traffic, industry, smoke and photochemical sources."""
    dataset = Dataset(spark, data_dir)
    sites_df = dataset.stations.select("sensor_id", "district", "site_type")
    return apportion_sources(
        hourly_means(dataset.readings, dataset.limits, POLLUTANTS).join(
            sites_df, "sensor_id", "left"
        )
    )
