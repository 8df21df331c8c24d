"""Arithmetic shared by the reports: durations, totals and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    """Convert seconds to fractional hours. Apply after summing to avoid accumulating floating-point error."""
    return as_column(seconds).cast("double") / SECONDS_PER_HOUR


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_as_double(amount: ColumnOrName) -> Column:
    """Sum a decimal column exactly, casting only the final total to double."""
    return sum_or_zero(amount).cast("double")


def sum_as_hours(seconds: ColumnOrName) -> Column:
    """Sum a column of seconds and convert the total to hours."""
    return seconds_to_hours(sum_or_zero(seconds))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Return the quotient if the denominator is positive, otherwise `default`."""
    divisor = as_column(denominator)
    return F.when(divisor > 0, as_column(numerator) / divisor).otherwise(default)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is not positive."""
    return safe_divide(part, total) * 100
