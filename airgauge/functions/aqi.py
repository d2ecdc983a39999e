"""Air quality index (AQI) expressions: piecewise-linear pollutant scores, the overall score and its range."""

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgauge.functions.columns import ColumnOrName, as_column, case_when
from airgauge.functions.measures import POLLUTANTS

UNHEALTHY_AQI_THRESHOLD = 100

# Score column for each pollutant. The order breaks ties when reporting the dominant pollutant.
SCORE_COLUMNS = {"NO2": "no2_aqi", "SO2": "so2_aqi", "CO": "co_aqi", "O3": "o3_aqi"}

# Exclusive bounds of AQI ranges 1 to 6. A score equal to a bound belongs to no range.
RANGE_BOUNDS = ((0, 50), (51, 100), (101, 150), (151, 200), (201, 250), (251, math.inf))


def _sql_double(value: float) -> str:
    """Format an exact SQL double literal. A bare ``4.4`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


class Band(NamedTuple):
    """A linear mapping from concentration to index that applies up to ``upper_bound`` (None means unbounded)."""

    pollutant: str
    upper_bound: float | None
    conc_low: float
    conc_high: float
    index_low: int
    index_high: int

    def line_sql(self, x: str) -> str:
        """Return SQL that interpolates the index at ``x``. Scores at band edges rely on computing the slope first."""
        if self.index_low == self.index_high:
            return _sql_double(self.index_low)
        slope = (self.index_high - self.index_low) / (self.conc_high - self.conc_low)
        return f"{_sql_double(slope)} * ({x} - {_sql_double(self.conc_low)}) + {_sql_double(self.index_low)}"


class AqiScheme:
    """AQI bands for all four pollutants, applied as one ``CASE`` expression per pollutant to avoid a join."""

    def __init__(self, bands: Iterable[Band]):
        self.bands = tuple(bands)
        missing = set(POLLUTANTS) - {
            band.pollutant for band in self.bands if band.upper_bound is None
        }
        if missing:
            raise ValueError(f"no unlimited top band for {', '.join(sorted(missing))}")

    def score(self, pollutant: str, column: str) -> Column:
        """Return the pollutant's score, truncated toward zero: 0 for null or NaN input, null on integer overflow."""
        if pollutant not in POLLUTANTS:
            raise ValueError(f"unknown pollutant {pollutant!r}")
        bands = [band for band in self.bands if band.pollutant == pollutant]
        bounded = sorted(band for band in bands if band.upper_bound is not None)
        top = max(
            (band for band in bands if band.upper_bound is None),
            key=lambda band: band.conc_low,
        )
        x = f"double(`{column}`)"
        cases = " ".join(
            f"WHEN {x} <= {_sql_double(band.upper_bound)} THEN {band.line_sql(x)}"
            for band in bounded
        )
        return F.expr(
            f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 0D {cases} ELSE {top.line_sql(x)} END"
        ).try_cast("int")

    def scores(self, concentration_cols: Mapping[str, str]) -> dict[str, Column]:
        """Return the four score columns by name, given a mapping of pollutant to concentration column."""
        return {
            score: self.score(name, concentration_cols[name])
            for name, score in SCORE_COLUMNS.items()
        }

    def aqi(self, concentration_cols: Mapping[str, str]) -> Column:
        """Return the overall AQI, given a mapping of pollutant to concentration column."""
        return overall_aqi(self.scores(concentration_cols).values())


def overall_aqi(
    scores: Iterable[ColumnOrName] = tuple(SCORE_COLUMNS.values()),
) -> Column:
    """Return the maximum pollutant score, treating nulls as 0."""
    return F.greatest(*map(F.zeroifnull, scores))


def range_of(aqi: ColumnOrName) -> Column:
    """Return the AQI range number (1 to 6), or null if the score falls in no range."""
    aqi = as_column(aqi)
    return case_when(
        ((aqi > low) & (aqi < high), range_id)
        for range_id, (low, high) in enumerate(RANGE_BOUNDS, 1)
    )


# Default bands for deployments without a bands table. NO2 and SO2 are in ppb, CO and O3 in ppm.
# Stored scores depend on their quirks: the upper CO bands are out of order and one of them scores 0.
LEGACY = AqiScheme(
    [
        Band("CO", 4.4, 0, 4.4, 0, 50),
        Band("CO", 9.4, 4.5, 9.4, 51, 100),
        Band("CO", 12.4, 9.5, 12.4, 101, 150),
        Band("CO", 15.4, 12.5, 15.4, 151, 200),
        Band("CO", 30.4, 15.5, 30.4, 301, 400),
        Band("CO", 40.4, 30.5, 40.4, 0, 0),
        Band("CO", None, 30.5, 40.4, 201, 300),
        Band("O3", 0.054, 0, 0.054, 0, 50),
        Band("O3", 0.070, 0.055, 0.070, 51, 100),
        Band("O3", 0.085, 0.071, 0.085, 101, 150),
        Band("O3", 0.105, 0.086, 0.105, 151, 200),
        Band("O3", None, 0.106, 0.2, 201, 300),
        Band("NO2", 53, 0, 53, 0, 50),
        Band("NO2", 100, 54, 100, 51, 100),
        Band("NO2", 360, 101, 360, 101, 150),
        Band("NO2", 649, 361, 649, 151, 200),
        Band("NO2", 1249, 650, 1249, 201, 300),
        Band("NO2", 1649, 1250, 1649, 301, 400),
        Band("NO2", None, 1650, 2049, 1650, 1650),
        Band("SO2", 35, 0, 35, 0, 50),
        Band("SO2", 75, 36, 75, 51, 100),
        Band("SO2", 185, 76, 185, 101, 150),
        Band("SO2", 304, 186, 304, 151, 200),
        Band("SO2", 604, 305, 604, 201, 300),
        Band("SO2", 804, 605, 804, 301, 400),
        Band("SO2", None, 805, 1004, 810, 810),
    ]
)
