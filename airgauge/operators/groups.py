"""Skew-aware ordered operations within groups, such as running totals and exact percentiles.

Most sensors fit easily in one task, but a gateway may send a third of all rows. :func:`apply_by_group_size` counts
the rows per group, then runs the same computation with two strategies: :class:`SingleTaskGroups` for small groups,
which shuffles once and uses windows, and :class:`RangePartitionedGroups` for hot groups, which distributes each
across many tasks. Both are exact.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airgauge.functions.columns import ColumnOrName, stack_columns
from airgauge.operators.skew import HotGroups, lookup_join
from airgauge.session import MAX_GROUP_ROWS, shuffle_partitions
from airgauge.sources.scratch import materialize

# Maps a value count to a 1-based rank in ascending order.
Position = Callable[[Column], Column]

# Target number of rows that each task sorts when groups are range-partitioned.
_ROWS_PER_RANGE = 1_000_000


def nearest_rank(percent: int) -> Position:
    """Return a function that computes the nearest rank, ``ceiling(percent * total / 100)``."""
    return lambda total: F.call_function("div", percent * total + 99, F.lit(100))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class GroupOperations(ABC):
    """Operations on rows grouped by ``keys``, using null-safe key equality."""

    are_split: bool

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys, where safe, so that later per-group operations avoid a shuffle."""

    @abstractmethod
    def in_chunks(self, df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
        """Add a ``chunk`` ID that splits each group into consecutive row ranges that each fit in one task."""

    @abstractmethod
    def in_overlapping_chunks(
        self, df: DataFrame, overlap: int, *order_by: ColumnOrName
    ) -> DataFrame:
        """Like :meth:`in_chunks`, but pad each side of a chunk with ``overlap`` copied rows whose ``own`` is false."""

    @abstractmethod
    def with_running_totals(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], **amounts: Column
    ) -> DataFrame:
        """Add each amount's running total within the group, including the current row. Amounts must not be null."""

    @abstractmethod
    def with_earlier_maxima(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], **values: Column
    ) -> DataFrame:
        """Add each value's maximum over the preceding rows in the group, or null if there is none."""

    @abstractmethod
    def order_statistics(
        self, df: DataFrame, columns: Sequence[str], **positions: Position
    ) -> DataFrame:
        """Return a struct per group and column with the non-null count (``total``) and the value at each position.

        The struct is null if there are no values.
        """

    @abstractmethod
    def with_lower_medians(
        self, df: DataFrame, source_cols: Mapping[str, str], min_values: int = 1
    ) -> DataFrame:
        """Add per-group lower medians as doubles; ``source_cols`` maps output names to source columns.

        The median is null if the group has fewer than ``min_values`` non-null values in that column.
        """


class SingleTaskGroups(GroupOperations):
    """Operations for groups that are known to fit in one task each."""

    are_split = False

    def gather(self, df: DataFrame) -> DataFrame:
        return df.repartition(*self.keys)

    def in_chunks(self, df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
        return df.withColumn("chunk", F.lit(0).cast("bigint"))

    def in_overlapping_chunks(
        self, df: DataFrame, overlap: int, *order_by: ColumnOrName
    ) -> DataFrame:
        return self.in_chunks(df).withColumn("own", F.lit(True))

    def with_earlier_maxima(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], **values: Column
    ) -> DataFrame:
        window = _preceding_window(Window.partitionBy(*self.keys).orderBy(*order_by))
        return df.withColumns(
            {name: F.max(value).over(window) for name, value in values.items()}
        )

    def with_running_totals(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], **amounts: Column
    ) -> DataFrame:
        window = _cumulative_window(Window.partitionBy(*self.keys).orderBy(*order_by))
        return df.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )

    def order_statistics(
        self, df: DataFrame, columns: Sequence[str], **positions: Position
    ) -> DataFrame:
        def build_statistics(values: str) -> Column:
            total = F.size(values).cast("bigint")
            fields = (
                F.element_at(values, rank_fn(total).cast("int")).alias(name)
                for name, rank_fn in positions.items()
            )
            return F.when(total > 0, F.struct(total.alias("total"), *fields))

        sorted_values = df.groupBy(*self.keys).agg(
            *(F.sort_array(F.collect_list(name)).alias(name) for name in columns)
        )
        return sorted_values.withColumns(
            {name: build_statistics(name) for name in columns}
        )

    def with_lower_medians(
        self, df: DataFrame, source_cols: Mapping[str, str], min_values: int = 1
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys)

        def lower_median(source: str) -> Column:
            median = F.expr(
                f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{source}`)"
            ).over(window)
            return F.when(F.count(source).over(window) >= min_values, median)

        return df.withColumns(
            {name: lower_median(source) for name, source in source_cols.items()}
        )


class RangePartitionedGroups(GroupOperations):
    """Operations that range-partition groups of any size across tasks; ``total`` estimates the overall row count."""

    are_split = True

    def __init__(self, keys: Sequence[str], total: int = 0):
        super().__init__(keys)
        self._total = total

    def gather(self, df: DataFrame) -> DataFrame:
        return df

    def in_chunks(self, df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
        sorted_df = self._in_ranges(df, order_by).sortWithinPartitions(
            *self.keys, *order_by
        )
        chunk_id = F.call_function(
            "div",
            F.monotonically_increasing_id(),
            F.lit(MAX_GROUP_ROWS.of(df.sparkSession)),
        )
        return materialize(sorted_df.withColumn("chunk", chunk_id))

    def in_overlapping_chunks(
        self, df: DataFrame, overlap: int, *order_by: ColumnOrName
    ) -> DataFrame:
        def chunk_id_at(offset: int) -> Column:
            return F.floor(
                (F.col("_place") + offset) / MAX_GROUP_ROWS.of(df.sparkSession)
            )

        numbered = self.with_running_totals(df, order_by, _place=F.lit(1))
        exploded = numbered.withColumn(
            "chunk", F.explode(F.sequence(chunk_id_at(-overlap), chunk_id_at(overlap)))
        )
        return exploded.withColumn("own", F.col("chunk") == chunk_id_at(0)).drop(
            "_place"
        )

    def with_running_totals(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], **amounts: Column
    ) -> DataFrame:
        window = _cumulative_window(
            Window.partitionBy("_group", "_range").orderBy(*order_by)
        )
        totals = {
            name: F.zeroifnull(name) + F.sum(amount).over(window)
            for name, amount in amounts.items()
        }
        return (
            self._with_carried(df, order_by, F.sum, amounts)
            .withColumns(totals)
            .drop("_group", "_range")
        )

    def with_earlier_maxima(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], **values: Column
    ) -> DataFrame:
        window = _preceding_window(
            Window.partitionBy("_group", "_range").orderBy(*order_by)
        )
        maxima = {
            name: F.greatest(name, F.max(value).over(window))
            for name, value in values.items()
        }
        return (
            self._with_carried(df, order_by, F.max, values)
            .withColumns(maxima)
            .drop("_group", "_range")
        )

    def order_statistics(
        self, df: DataFrame, columns: Sequence[str], **positions: Position
    ) -> DataFrame:
        column_groups = RangePartitionedGroups(
            [*self.keys, "column"], self._total * len(columns)
        )
        counts = materialize(
            df.select(
                *self.keys, stack_columns({name: name for name in columns}, "column")
            )
            .groupBy(*column_groups.keys, "value")
            .agg(F.count("value").alias("copies"))
        )
        totals = counts.groupBy(*column_groups.keys).agg(F.sum("copies").alias("total"))
        ranked = column_groups._attach(
            column_groups.with_running_totals(counts, ["value"], up_to=F.col("copies")),
            totals,
        )
        total = F.col("total")
        cumulative_count = F.col("up_to")
        value = F.col("value")
        values_at_ranks = ranked.groupBy(*column_groups.keys, "total").agg(
            *(
                F.min(F.when(cumulative_count >= rank_fn(total), value)).alias(name)
                for name, rank_fn in positions.items()
            )
        )
        statistics = F.when(total > 0, F.struct("total", *positions))
        return values_at_ranks.groupBy(*self.keys).agg(
            *(
                F.max(F.when(F.col("column") == name, statistics)).alias(name)
                for name in columns
            )
        )

    def with_lower_medians(
        self, df: DataFrame, source_cols: Mapping[str, str], min_values: int = 1
    ) -> DataFrame:
        def lower_median(source: str) -> Column:
            return F.when(
                F.col(source)["total"] >= min_values,
                F.col(source)["middle"].cast("double"),
            )

        df = materialize(df)
        statistics = self.order_statistics(
            df, list(source_cols.values()), middle=nearest_rank(50)
        )
        medians = (
            lower_median(source).alias(name) for name, source in source_cols.items()
        )
        return self._attach(df, statistics.select(*self.keys, *medians))

    def _in_ranges(self, df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
        """Range-partition the rows. Every action resamples the boundaries, so derived results must be materialized."""
        num_partitions = max(
            shuffle_partitions(df.sparkSession), -(-self._total // _ROWS_PER_RANGE)
        )
        return df.repartitionByRange(num_partitions, *self.keys, *order_by)

    def _with_carried(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        total: Callable[..., Column],
        values: Mapping[str, Column],
    ) -> DataFrame:
        """Range-partition the rows and add each value's ``total`` aggregate over the group's preceding partitions."""
        partitioned = self._in_ranges(df, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
        keyed = self._with_group(materialize(partitioned))
        window = _preceding_window(Window.partitionBy("_group").orderBy("_range"))
        prefix_totals = (
            keyed.groupBy("_group", "_range")
            .agg(*(total(value).alias(name) for name, value in values.items()))
            .withColumns({name: total(name).over(window) for name in values})
            .withColumn("_runs_on", F.count("*").over(window) > 0)
        )
        # Only one group can span each partition boundary, so the broadcast has at most one row per partition.
        return keyed.join(
            F.broadcast(prefix_totals.filter("_runs_on").drop("_runs_on")),
            ["_group", "_range"],
            "left",
        )

    def _with_group(self, df: DataFrame) -> DataFrame:
        """Pack the keys into a ``_group`` struct for use as a null-safe join key."""
        return df.withColumn("_group", F.struct(*self.keys))

    def _attach(self, df: DataFrame, group_values: DataFrame) -> DataFrame:
        lookup = materialize(self._with_group(group_values).drop(*self.keys))
        return lookup_join(self._with_group(df), lookup, ["_group"]).drop("_group")


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[DataFrame, GroupOperations], DataFrame],
    max_rows: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to all groups: in one task each for up to ``max_rows`` rows, and range-partitioned otherwise.

    Counting reads only the key columns, so pass ``df`` before any expensive transformation. Precomputed group
    sizes can be passed as ``counts``, as for :class:`~airgauge.operators.skew.HotGroups`.
    """
    hot_groups = HotGroups(df, keys, max_rows, counts)
    if not hot_groups.total:
        return func(df, SingleTaskGroups(keys))
    sized = hot_groups.with_sizes(df, "_size")
    single_task_result = func(
        sized.filter("_size IS NULL").drop("_size"), SingleTaskGroups(keys)
    )
    return single_task_result.unionByName(
        func(
            sized.filter("_size IS NOT NULL").drop("_size"),
            RangePartitionedGroups(keys, hot_groups.total),
        )
    )


def compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **amounts: Column,
) -> DataFrame:
    """Apply :meth:`GroupOperations.with_running_totals`, choosing the strategy by group size."""
    return apply_by_group_size(
        df,
        keys,
        lambda subset, groups: groups.with_running_totals(subset, order_by, **amounts),
    )


def distinct_by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows while keeping each small group in one partition.

    A plain ``distinct`` spreads a group across all partitions, so a later per-group aggregation gains nothing
    from partial aggregation and shuffles every row again.
    """
    return apply_by_group_size(
        df, keys, lambda subset, groups: groups.gather(subset).distinct()
    )
