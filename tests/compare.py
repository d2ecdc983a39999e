"""Helpers for comparing results with each other and with their reference SQL."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from airgauge.catalog import Query, load_reference_sql
from airgauge.functions.measures import MEASURES


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement).arrow())


def read_table(data_dir: str | Path, name: str) -> pd.DataFrame:
    """Read a Parquet table from ``data_dir`` into pandas."""
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def read_valid_readings(data_dir: str | Path) -> pd.DataFrame:
    """Return the stored readings with invalid values replaced by NaN."""
    readings = read_table(data_dir, "iot_data")
    for limits in read_table(data_dir, "measure_limits").itertuples():
        values = readings[MEASURES[limits.measure]]
        readings[values.name] = values.where(
            (values != 0) & values.between(limits.valid_min, limits.valid_max)
        )
    return readings


def _in_order(result: DataFrame | pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with doubles last so that rounding errors cannot misalign rows."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sortable = (field for field in table.schema if not pa.types.is_nested(field.type))
    fields = sorted(sortable, key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in fields])


def _compare_with_tolerance(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if actual.type != pa.float64():
        return np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())]
        )
    is_close = np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
    )
    return is_close & (actual.is_null().to_numpy() == expected.is_null().to_numpy())


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = _in_order(actual), _in_order(expected)
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"\n   got {schemas[0]}\nwanted {schemas[1]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            mismatches = np.flatnonzero(
                ~_compare_with_tolerance(actual[name], expected[name])
            )
            actual_row, expected_row = (
                table.take(mismatches[:1]).to_pylist() for table in (actual, expected)
            )
            assert not len(
                mismatches
            ), f"{name} differs in {len(mismatches)} rows\n   got {actual_row}\nwanted {expected_row}"


def assert_matches_definition(
    result: DataFrame, query: Query, data_dir: str | Path
) -> None:
    """Assert that the result matches the output of the query's reference SQL."""
    assert_same_table(result, run_sql(load_reference_sql(query), data_dir))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a small DataFrame contains exactly the expected rows, in any order."""
    actual_counts = Counter(map(tuple, actual.collect()))
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"\nsurplus {list((actual_counts - expected_counts).elements())}\nmissing {list((expected_counts - actual_counts).elements())}"
