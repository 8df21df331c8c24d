"""Locale-independent formatting of values for text output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.measures import percentage

# Units for abbreviated amounts as (unit size, decimal places, suffix), largest first.
AMOUNT_UNITS = ((1e9, 2, "B"), (1e6, 1, "M"), (1e3, 0, "K"))
# Downstream consumers of the per-order statistics parse this exact wording.
ORDER_STATS_LABEL = "Produits distincts: %d, Quantité totale: %s"
ELLIPSIS = "..."


def _apply_decimal_separator(number_str: Column, decimal_sep: str) -> Column:
    return (
        number_str if decimal_sep == "." else F.translate(number_str, ".", decimal_sep)
    )


def format_label(separator: str, *cols: ColumnOrName) -> Column:
    """Concatenate columns with a separator. Nulls become empty strings so that later fields keep their position."""
    string_cols = [F.coalesce(as_column(col).cast("string"), F.lit("")) for col in cols]
    return F.concat_ws(separator, *string_cols)


def format_month(col: ColumnOrName) -> Column:
    """Format a date or timezone-naive timestamp as year and month, such as `2024-03`."""
    return F.substring_index(as_column(col).cast("date").cast("string"), "-", 2)


def exact(amount: ColumnOrName) -> Column:
    """Format a decimal at full precision, stripping trailing zeros after the first decimal place: `129.3465`, `6.0`."""
    return F.regexp_replace(as_column(amount).cast("string"), r"(\.[0-9]+?)0+\z", "$1")


def format_fixed(
    col: ColumnOrName, decimals: int, suffix: str = "", decimal_sep: str = "."
) -> Column:
    """Format a double to `decimals` places, rounded half up and without digit grouping, and append `suffix`."""
    number_str = _apply_decimal_separator(
        F.format_string(f"%.{decimals}f", col), decimal_sep
    )
    return F.when(F.isnotnull(col), F.concat(number_str, F.lit(suffix)))


def short_amount(dollars: ColumnOrName, decimal_sep: str = ".") -> Column:
    """Abbreviate a dollar amount, such as `$44.5M`. The unit is chosen before rounding, so 999,600 gives `$1000K`."""
    amount = as_column(dollars)
    unit_branches = [
        F.when(
            amount >= unit_size,
            format_fixed(amount / unit_size, decimals, suffix, decimal_sep),
        )
        for unit_size, decimals, suffix in AMOUNT_UNITS
    ]
    return F.concat(F.lit("$"), F.coalesce(*unit_branches, format_fixed(amount, 0)))


def format_hourly_amount(dollars: ColumnOrName, decimal_sep: str = ".") -> Column:
    """Format an amount in dollars per hour, such as `$1.7M/h`."""
    return F.concat(short_amount(dollars, decimal_sep), F.lit("/h"))


def quoted_title(name: ColumnOrName, width: int = 40) -> Column:
    """Wrap a title in double quotes, truncating it with an ellipsis if it is longer than `width`."""
    truncated = F.concat(F.substring(name, 1, width - len(ELLIPSIS)), F.lit(ELLIPSIS))
    display_name = F.when(F.length(name) > width, truncated).otherwise(as_column(name))
    return F.concat(F.lit('"'), display_name, F.lit('"'))


def rate_label(
    completed: ColumnOrName, total: ColumnOrName, decimal_sep: str = "."
) -> Column:
    """Format a rate as a percentage, rounded half to even to one decimal place, then a tab and `(completed/total)`."""
    percent = F.format_number(F.coalesce(percentage(completed, total), F.lit(0.0)), 1)
    return F.format_string(
        "%s%%\t(%d/%d)",
        _apply_decimal_separator(percent, decimal_sep),
        completed,
        total,
    )


def format_order_stats(
    distinct_products: ColumnOrName, total_quantity: ColumnOrName
) -> Column:
    """Format an order's distinct product count and total quantity as a single label."""
    return F.format_string(ORDER_STATS_LABEL, distinct_products, exact(total_quantity))
