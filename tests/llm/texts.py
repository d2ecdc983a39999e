"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa ré si to vü wa".split()

# Null, empty, blank, very short and non-ASCII texts, plus assorted whitespace characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a\x00 a a\x00",
    "日本語 テキスト 😀",
    "x y z\x0bw\x1cv\n\n\nend\n",
]


def words(count: int, seed: object) -> list[str]:
    """Generate ``count`` lowercase words, deterministic for a given seed."""
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    """Generate a text of ``count`` space-separated words."""
    return " ".join(words(count, seed))


def table(
    spark: SparkSession, rows: list[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])
