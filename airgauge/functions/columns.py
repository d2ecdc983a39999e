"""General-purpose column expressions not provided by ``pyspark.sql.functions``."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, map(as_column, columns))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def case_when(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a ``CASE WHEN`` expression from ordered (condition, value) pairs. Callers may chain ``otherwise``."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``; null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def correlation(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Pearson correlation aggregate; null for a constant series, where ``corr`` fails in ANSI mode."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def previous_non_null(column: str, window: WindowSpec) -> Column:
    """Return the column's previous non-null value in the window."""
    return F.expr(f"lag(`{column}`) IGNORE NULLS").over(window)


def next_non_null(column: str, window: WindowSpec) -> Column:
    """Return the column's next non-null value in the window."""
    return F.expr(f"lead(`{column}`) IGNORE NULLS").over(window)


def stack_columns(columns: Mapping[str, ColumnOrName], label_col: str) -> Column:
    """Unpivot ``columns`` into one row per entry, with the key in ``label_col`` and the value in ``value``.

    Unlike ``DataFrame.unpivot``, this generator expression preserves partitioning for downstream operations.
    """
    stack_args = (
        column for name, value in columns.items() for column in (F.lit(name), value)
    )
    return F.stack(F.lit(len(columns)), *stack_args).alias(label_col, "value")
