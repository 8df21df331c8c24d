"""Row filters, and a predicate pushdown barrier that avoids re-evaluating expensive expressions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With more parsing expressions per generator, the generated method can exceed the JVM's 8,000-byte JIT limit.
_COLUMNS_PER_GENERATOR = 3


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR. An empty sequence evaluates to false."""
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so that later filters reuse the computed values.

    Spark pushes a filter below a projection by inlining the projected expressions, so an input line
    would be split again for every filtered field. Such filters are not pushed past a generator, and a
    generator over a one-element array yields exactly one row.
    """
    names = list(columns)
    for start in range(0, len(names), _COLUMNS_PER_GENERATOR):
        batch = names[start : start + _COLUMNS_PER_GENERATOR]
        batch_struct = F.struct(*(columns[name].alias(name) for name in batch))
        rows = rows.select("*", F.inline(F.array(batch_struct)))
    return rows


def with_required_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add the columns and drop rows where any of them is null."""
    return drop_null_rows(with_pushdown_barrier(rows, **columns), *columns)


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null."""
    return (
        rows.filter(reduce(operator.and_, map(F.isnotnull, columns)))
        if columns
        else rows
    )


def filter_positive(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of the given columns are greater than zero."""
    return rows.filter(reduce(operator.and_, (F.col(column) > 0 for column in columns)))
