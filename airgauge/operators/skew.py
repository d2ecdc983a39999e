"""Hot key detection and skew-resistant joins."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgauge.session import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    STREAM_SALTS,
    shuffle_partitions,
)
from airgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

JoinType = Literal["inner", "left", "left_semi"]

# Maximum number of hot groups inlined in the query plan. Above this they are joined as a table, with the same result.
MAX_LISTED_GROUPS = 1000

# Salts hash to arbitrary partitions, so a hot key gets several per target task to even out the load.
_SALTS_PER_TASK = 16


class HotGroups:
    """The groups in ``rows`` with more than ``max_rows`` rows. ``total`` is their combined row count.

    Pass precomputed ``counts`` to avoid scanning ``rows``. It must have the key columns and a ``count`` column,
    and cover at least the hot groups.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        max_rows: int | None = None,
        counts: DataFrame | None = None,
    ):
        self.max_rows = max_rows or MAX_GROUP_ROWS.of(rows.sparkSession)
        self._group = F.xxhash64(*keys)
        size_agg = F.count("*")
        if counts is not None:
            rows = counts.filter(F.col("count") > self.max_rows)
            size_agg = F.sum("count")
        group_sizes = rows.groupBy(self._group.alias("_hot_group")).agg(
            size_agg.alias("_hot_rows")
        )
        hot_groups = group_sizes.filter(F.col("_hot_rows") > self.max_rows)
        self._listed = dict(hot_groups.take(MAX_LISTED_GROUPS + 1))
        self._table = None
        num_groups = len(self._listed)
        self.total = sum(self._listed.values())
        if num_groups > MAX_LISTED_GROUPS:
            hot_groups = materialize(hot_groups)
            num_groups, self.total = hot_groups.agg(
                F.count("*"), F.sum("_hot_rows")
            ).first()
            self._table = (
                F.broadcast(hot_groups)
                if num_groups <= MAX_BROADCAST_ROWS.of(rows.sparkSession)
                else hot_groups
            )
        if num_groups:
            log.info("%d groups of %s are too large for one task", num_groups, keys)

    def with_sizes(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` to any DataFrame with the key columns: the group size for hot groups, otherwise null."""
        if self._table is not None:
            joined = rows.join(self._table, self._group == F.col("_hot_group"), "left")
            return joined.drop("_hot_group").withColumnRenamed("_hot_rows", name)
        entries = ", ".join(
            f"{group_hash}L, {size}L" for group_hash, size in self._listed.items()
        )
        size_map = F.expr(f"CAST(map({entries}) AS MAP<BIGINT, BIGINT>)")
        return rows.withColumn(
            name, F.when(self._group.isin(list(self._listed)), size_map[self._group])
        )


def count_hot_keys(
    rows: DataFrame, key: str, subkey: str
) -> tuple[DataFrame, DataFrame]:
    """Compute the ``counts`` for :class:`HotGroups` by ``key`` and by ``(key, subkey)`` in a single pass."""
    spark = rows.sparkSession
    grouped = rows.groupingSets([[key], [key, subkey]], key, subkey)
    counts = grouped.agg(
        F.count("*").alias("count"), (F.grouping(subkey) == 1).alias("_whole")
    )
    hot_counts = counts.filter(F.col("count") > MAX_GROUP_ROWS.of(spark))
    collected = hot_counts.limit(MAX_LISTED_GROUPS + 1).toArrow()
    hot_counts = (
        materialize(hot_counts)
        if len(collected) > MAX_LISTED_GROUPS
        else spark.createDataFrame(collected, hot_counts.schema)
    )
    return hot_counts.filter("_whole").select(key, "count"), hot_counts.filter(
        "NOT _whole"
    ).select(key, subkey, "count")


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    also: Column | None,
) -> DataFrame:
    if also is None:
        return rows.join(lookup, list(keys), how)
    lookup_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = (
        F.col(key) == F.col(alias) for key, alias in lookup_aliases.items()
    )
    return rows.join(
        lookup.withColumnsRenamed(lookup_aliases), [*key_conditions, also], how
    ).drop(*lookup_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating its lookup rows for every salt.

    A stream cannot be counted, so all its keys get the same number of salts. Spark's size estimates ignore the
    replication, so a merge hint prevents it from broadcasting the replicated lookup.
    """
    spark = rows.sparkSession
    if rows.isStreaming:
        num_salts = F.lit(STREAM_SALTS.of(spark))
    else:
        hot_groups = HotGroups(rows, keys)
        rows = hot_groups.with_sizes(rows, "_size")
        lookup = hot_groups.with_sizes(lookup, "_size")
        num_tasks = F.least(
            F.zeroifnull("_size") / hot_groups.max_rows,
            F.lit(shuffle_partitions(spark)),
        )
        num_salts = F.greatest(F.ceil(_SALTS_PER_TASK * num_tasks), F.lit(1)).cast(
            "int"
        )
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), num_salts)
    ).drop("_size")
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_size")
    return _join(
        salted_rows, replicated_lookup.hint("merge"), [*keys, "_salt"], how, also
    ).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    at_most: int | None = None,
    also: Column | None = None,
) -> DataFrame:
    """Broadcast join a small lookup to avoid shuffling ``rows``, or fall back to :func:`salted_join`.

    Unless ``at_most`` gives an upper bound on its row count, the lookup is counted and so should be materialized.
    Rows match when their ``keys`` are equal and the extra join condition ``also`` holds.
    """
    if (at_most or lookup.count()) <= MAX_BROADCAST_ROWS.of(lookup.sparkSession):
        return _join(rows, F.broadcast(lookup), keys, how, also)
    log.info("the lookup by %s is too large to broadcast", keys)
    return salted_join(rows, lookup, keys, how, also)
