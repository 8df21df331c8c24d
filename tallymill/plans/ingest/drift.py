"""Measure discrepancies between naive comma splitting and quote-aware parsing of retail lines.

Useful when migrating from a tool that ignores quotes: it shows which totals will change and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.measures import sum_or_zero
from tallymill.functions.parsing import number, trim
from tallymill.operators.aggregates import cast_decimals_to_double, union_with_tag
from tallymill.operators.filters import with_pushdown_barrier, drop_null_rows
from tallymill.sources.dialects import UnquotedCsvDialect
from tallymill.sources.layouts import RETAIL_FEED, SALES
from tallymill.sources.lines import read_lines
from tallymill.sources.records import is_data_line, parse_records


def split_ignoring_quotes(
    lines: DataFrame, min_fields: int = len(SALES.columns)
) -> DataFrame:
    """Split retail data lines into `fields`, ignoring quotes, and keep those with at least `min_fields` fields."""
    split_lines = with_pushdown_barrier(
        lines.filter(is_data_line(RETAIL_FEED)),
        fields=UnquotedCsvDialect().split(F.col("line")),
    )
    return split_lines.filter(F.size("fields") >= min_fields)


def plain_split_widths(
    spark: SparkSession, source: str, *, min_fields: int = len(SALES.columns)
) -> DataFrame:
    """List the field count of each retail line a naive split accepts. Lines with extra fields are misparsed."""
    lines = read_lines(spark, source, RETAIL_FEED.table, numbered=True)
    return split_ignoring_quotes(lines, min_fields).select(
        "record_no", "file_name", F.size("fields").alias("field_count")
    )


def plain_split_profit_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find customers whose profit or record count differs between naive and quote-aware parsing."""
    lines = read_lines(spark, source, RETAIL_FEED.table)
    parsers = {"customer_name": trim, "profit": number}
    positional_exprs = {
        column: parse(F.get("fields", SALES.index(column)))
        for column, parse in parsers.items()
    }
    parsed_by_mode = {
        "quoted": parse_records(lines, SALES, **parsers).select(*parsers),
        "plain": with_pushdown_barrier(
            split_ignoring_quotes(lines), **positional_exprs
        ).select(*parsers),
    }
    profit_by_mode = {
        mode: F.when(F.col("reading") == mode, F.col("profit"))
        for mode in parsed_by_mode
    }
    comparison = (
        drop_null_rows(union_with_tag(parsed_by_mode, "reading"), "profit")
        .groupBy("customer_name")
        .agg(
            *(
                F.count(profit).alias(f"{mode}_rows")
                for mode, profit in profit_by_mode.items()
            ),
            *(
                sum_or_zero(profit).alias(f"{mode}_profit")
                for mode, profit in profit_by_mode.items()
            ),
        )
    )
    has_mismatch = (F.col("quoted_rows") != F.col("plain_rows")) | (
        F.col("quoted_profit") != F.col("plain_profit")
    )
    return cast_decimals_to_double(comparison.filter(has_mismatch))
