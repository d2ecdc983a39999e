"""Shared helpers for corpus operators: table reads, document keys and distributed row numbering.

Operators read only the columns they reference and never add temporary columns to the caller's rows, so additional
input columns can have any name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.sources.scratch import materialize

_MAX_DOC_ID = 2**63 - 1

# ``monotonically_increasing_id`` stores the per-partition row index in this many low bits, and the partition ID above.
_ROW_INDEX_BITS = 33


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``NAME.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def doc_key() -> Column:
    """Return a non-null 64-bit hash of ``doc_id`` and ``text``.

    Duplicate rows share a key and count as one document. Different texts with the same or a null ID get different keys.
    """
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def doc_sort_key() -> Column:
    """Return ``doc_id`` as a sort key with nulls last."""
    return F.coalesce("doc_id", F.lit(_MAX_DOC_ID))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``doc_key`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        doc_key().alias("doc_key"),
        text_or_empty().alias("text"),
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_key().alias("doc_key"), F.struct("*").alias("row"))


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a consecutive zero-based row index in ``order_by`` order.

    Range partitions are sorted in parallel and materialised, so task retries cannot change the numbering. Only the
    partition sizes (one row per shuffle partition) are processed in a single task and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        "_range", F.shiftright(index_col, _ROW_INDEX_BITS)
    )
    preceding_rows = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offset = preceding_rows - F.shiftleft("_range", _ROW_INDEX_BITS)
    offsets_df = materialize(
        indexed_df.groupBy("_range").count().select("_range", offset.alias("_shift"))
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.withColumn(index_col, F.col(index_col) + F.col("_shift")).drop(
        "_range", "_shift"
    )
