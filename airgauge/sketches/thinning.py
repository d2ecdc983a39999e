"""Time series downsampling that keeps the linear interpolation error within a tolerance.

A series is split greedily into the minimum number of *segments* whose value range is within the tolerance. Keeping
both endpoints of each segment would meet the error bound; extending lines beyond them drops even more points.

Every series is processed in fixed-size chunks, and a segment may span chunk boundaries. Each chunk is therefore
first summarized as the few candidate positions where an earlier segment could end. One pass over those summaries
finds where the first new segment starts in each chunk, and the chunks are then downsampled independently. A typical
series is processed in a single task, while a very long one is distributed across tasks. The result is the same.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from airgauge.operators.groups import GroupOperations, apply_by_group_size
from airgauge.operators.readings import drop_null_sensor_ids
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

CHUNK_POINTS = 50_000

_POINTS_SCHEMA = "sensor_id string, date_time timestamp_ntz, value float"
_CHUNK_SUMMARY_SCHEMA = "sensor_id string, chunk long, position long, value double, open_low double, open_high double"
_CHUNK_BOUNDARY_SCHEMA = (
    "sensor_id string, chunk long, first_start long, ends_stretch boolean"
)
_NO_START = -1


@dataclass(frozen=True)
class _Thinner:
    """Executor-side downsampling steps, each applied to one chunk or to one sensor's chunk summaries."""

    tolerance: float
    chunk_points: int

    def thin_whole(self, series: pd.DataFrame) -> pd.DataFrame:
        """Run all three steps on a series that fits in a single task."""
        series = series.sort_values("date_time", ignore_index=True)
        if len(series) <= self.chunk_points:
            return self.thin(series.assign(first_start=0, ends_stretch=True))
        series["chunk"] = series.index // self.chunk_points
        boundaries = self.hand_over(
            pd.concat(self.report(chunk) for _, chunk in series.groupby("chunk"))
        )
        return pd.concat(
            self.thin(chunk) for _, chunk in series.merge(boundaries).groupby("chunk")
        )

    def report(self, chunk: pd.DataFrame) -> pd.DataFrame:
        """Summarize a chunk as the candidate positions where a segment from an earlier chunk could end.

        Such a segment can only end at a new minimum or maximum of the chunk's first segment, or just after that segment.
        """
        chunk = chunk.sort_values("date_time", ignore_index=True)
        series = chunk["value"].to_numpy(float)
        values, cache = series.tolist(), {}
        prefix = series[: self._stretch_end(values, 0) + 2]
        running_range = np.maximum.accumulate(prefix) - np.minimum.accumulate(prefix)
        positions = np.flatnonzero(np.diff(running_range, prepend=-1.0) > 0)
        last_starts = [
            self._last_start(values, int(position), cache) for position in positions
        ]
        lows, highs = (
            ufunc.accumulate(series[::-1])[::-1][last_starts]
            for ufunc in (np.minimum, np.maximum)
        )
        candidates = chunk.loc[positions, ["sensor_id", "chunk"]]
        return candidates.assign(
            position=positions, value=series[positions], open_low=lows, open_high=highs
        )

    def hand_over(self, summaries: pd.DataFrame) -> pd.DataFrame:
        """Resolve segment boundaries by carrying the open segment's value range across a sensor's chunks."""
        low, high, starts = -inf, inf, {}
        for candidate in summaries.sort_values(["chunk", "position"]).itertuples():
            if starts.setdefault(candidate.chunk, _NO_START) == _NO_START:
                low = min(low, candidate.value)
                high = max(high, candidate.value)
                if high - low > self.tolerance:
                    starts[candidate.chunk], low, high = (
                        candidate.position,
                        candidate.open_low,
                        candidate.open_high,
                    )
        boundaries = pd.DataFrame(starts.items(), columns=["chunk", "first_start"])
        ends_segment = boundaries["first_start"].shift(-1, fill_value=0) == 0
        return boundaries.assign(
            sensor_id=summaries["sensor_id"].iat[0], ends_stretch=ends_segment
        )

    def thin(self, chunk: pd.DataFrame) -> pd.DataFrame:
        """Downsample a chunk to its first and last segment endpoints plus the points needed to stay within tolerance."""
        chunk = chunk.sort_values("date_time", ignore_index=True)
        times = chunk["date_time"].astype("int64").tolist()
        values = chunk["value"].tolist()
        start = int(chunk["first_start"].iat[0])
        ends_segment = chunk["ends_stretch"].iat[0]
        if start == _NO_START:
            keep_positions = [len(values) - 1] if ends_segment else []
        else:
            if not ends_segment:
                del values[self._last_start(values, start, {}) + 1 :]
            keep_positions = [max(start - 1, 0)]
            while (anchor := keep_positions[-1]) < len(values) - 1:
                keep_positions.append(
                    max(
                        self._stretch_end(values, anchor),
                        self._line_end(times, values, anchor),
                    )
                )
        return chunk.loc[keep_positions, ["sensor_id", "date_time", "value"]]

    def _stretch_end(self, values: Sequence[float], start: int) -> int:
        """Return the last position of the longest segment that begins at ``start``."""
        low = high = values[start]
        for position in range(start + 1, len(values)):
            if not low <= values[position] <= high:
                low = min(low, values[position])
                high = max(high, values[position])
                if high - low > self.tolerance:
                    return position - 1
        return len(values) - 1

    def _line_end(
        self, times: Sequence[int], values: Sequence[float], start: int
    ) -> int:
        """Return the farthest position whose line from ``start`` keeps all intermediate points strictly within tolerance."""
        max_error = self.tolerance * (1 - 1e-9)
        min_slope = -inf
        max_slope = inf
        end = start + 1
        for position in range(start + 1, len(values)):
            time_delta = times[position] - times[start]
            value_delta = values[position] - values[start]
            if min_slope <= value_delta / time_delta <= max_slope:
                end = position
            if (slope := (value_delta - max_error) / time_delta) > min_slope:
                min_slope = slope
            if (slope := (value_delta + max_error) / time_delta) < max_slope:
                max_slope = slope
            if min_slope > max_slope:
                break
        return end

    def _last_start(
        self, values: Sequence[float], start: int, cache: dict[int, int]
    ) -> int:
        """Return the start of the last segment when segmenting from ``start``, memoizing results in ``cache``."""
        visited = []
        while (
            start not in cache
            and (end := self._stretch_end(values, start)) < len(values) - 1
        ):
            visited.append(start)
            start = end + 1
        cache.update(dict.fromkeys([*visited, start], cache.get(start, start)))
        return cache[start]


def _apply(
    grouped: GroupedData, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInPandas``.

    Without the lambda, Spark would count a bound method's ``self`` as a parameter and also pass the grouping key.
    """
    return grouped.applyInPandas(lambda pdf: func(pdf), schema)


def thin_series(
    readings: DataFrame, tolerance: float, chunk_points: int = CHUNK_POINTS
) -> DataFrame:
    """Downsample the series of each ``sensor_id``, using the maximum float ``value`` per ``date_time``."""
    thinner = _Thinner(tolerance, chunk_points)
    chunk_keys = ["sensor_id", "chunk"]

    def downsample(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        points = (
            group_ops.gather(df)
            .groupBy("sensor_id", "date_time")
            .agg(F.max("value").alias("value"))
        )
        if not group_ops.are_split:
            return _apply(
                points.groupBy("sensor_id"), thinner.thin_whole, _POINTS_SCHEMA
            )
        numbered = group_ops.with_running_totals(points, ["date_time"], chunk=F.lit(1))
        chunks = materialize(
            numbered.withColumn("chunk", F.expr(f"(chunk - 1) DIV {chunk_points}"))
        )
        summaries = _apply(
            chunks.groupBy(*chunk_keys), thinner.report, _CHUNK_SUMMARY_SCHEMA
        )
        boundaries = materialize(
            _apply(
                summaries.groupBy("sensor_id"),
                thinner.hand_over,
                _CHUNK_BOUNDARY_SCHEMA,
            )
        )
        return _apply(
            lookup_join(chunks, boundaries, chunk_keys).groupBy(*chunk_keys),
            thinner.thin,
            _POINTS_SCHEMA,
        )

    return apply_by_group_size(readings, ["sensor_id"], downsample)


def series_compression(
    spark: SparkSession,
    data_dir: str,
    tolerance_ppb: float = 10.0,
    chunk_points: int = CHUNK_POINTS,
) -> DataFrame:
    """Downsample each sensor's NO2 series for charts and long-term storage, staying within 10 ppb of every point."""
    dataset = Dataset(spark, data_dir)
    no2 = drop_null_sensor_ids(dataset.readings).select(
        "sensor_id", "date_time", dataset.limits.valid("NO2").alias("value")
    )
    return thin_series(
        no2.where(F.isnotnull("value")), tolerance_ppb, chunk_points
    ).withColumnRenamed("value", "no2")
