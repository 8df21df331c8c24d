"""Parse delimited lines into typed records and report rejected lines.

A *data line* is neither blank nor a header. A *record* is a data line with the fields required by its
file's layout; any other data line is *malformed*.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import is_blank, trim
from tallymill.operators.filters import any_of, with_pushdown_barrier, drop_null_rows
from tallymill.sources.layouts import Feed, Layout
from tallymill.sources.lines import read_lines
from tallymill.storage.scratch import materialize

Parser = Callable[[Column], Column]

REJECT_COLUMNS = ("file_name", "record_no", "reason", "line")


def is_header(prefixes: Sequence[str], substrings: Sequence[str] = ()) -> Column:
    """Check whether a line is a header. In concatenated files, headers can appear on any line."""
    line = F.col("line")
    return any_of([*map(line.startswith, prefixes), *map(line.contains, substrings)])


def is_data_line(feed: Feed) -> Column:
    """Check whether a line is neither blank nor a header."""
    return ~is_header(feed.header_prefixes) & ~is_blank("line")


def is_from_layout(layout: Layout) -> Column:
    """Check whether a line's file name matches the layout's prefix."""
    return (
        F.col("file_name").startswith(layout.file_prefix)
        if layout.file_prefix
        else F.lit(True)
    )


def with_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Filter to data lines and add their raw fields as the array column `fields`."""
    return with_pushdown_barrier(
        lines.filter(is_data_line(feed)), fields=feed.dialect.split(F.col("line"))
    )


def has_expected_field_count(layout: Layout) -> Column:
    """Check whether `fields` has the number of fields that the layout expects."""
    return layout.feed.dialect.has_width(F.col("fields"), len(layout.columns))


def field(layout: Layout, column: str) -> Column:
    """Extract the untrimmed text of the named column from `fields`."""
    return layout.feed.dialect.field(F.col("fields"), layout.index(column))


def _parse_columns(layout: Layout, parsers: Mapping[str, Parser]) -> dict[str, Column]:
    return {column: parse(field(layout, column)) for column, parse in parsers.items()}


def parse_records(lines: DataFrame, layout: Layout, **parsers: Parser) -> DataFrame:
    """Filter to the lines that match a layout and parse the named columns with the given parsers.

    Only the named columns are parsed: `parse_records(lines, SALES, state=trim)`.
    """
    # Blank lines fail the field count check, so they need no separate filter.
    candidates_df = lines.filter(
        is_from_layout(layout) & ~is_header(layout.feed.header_prefixes)
    )
    valid_df = with_pushdown_barrier(
        candidates_df, fields=layout.feed.dialect.split(F.col("line"))
    ).filter(has_expected_field_count(layout))
    return with_pushdown_barrier(valid_df, **_parse_columns(layout, parsers)).drop(
        "fields"
    )


def read_records(
    spark: SparkSession,
    source: str,
    layout: Layout,
    *,
    numbered: bool = False,
    **parsers: Parser,
) -> DataFrame:
    """Read and parse a layout's records from a source. Files of other kinds are not read."""
    lines = read_lines(
        spark, source, layout.feed.table, kind=layout.file_prefix, numbered=numbered
    )
    return parse_records(lines, layout, **parsers)


def read_fields(
    spark: SparkSession, source: str, layout: Layout, *columns: str
) -> DataFrame:
    """Read the given columns (all by default) of a layout's records as trimmed strings."""
    parsers = dict.fromkeys(columns or layout.columns, trim)
    return read_records(spark, source, layout, **parsers).select(*parsers)


def malformed_reason(feed: Feed) -> Column:
    """Return the reason a line is malformed, or null for a valid record. Requires the `fields` column."""
    has_known_layout = any_of([is_from_layout(layout) for layout in feed.layouts])
    has_valid_field_count = any_of(
        [
            is_from_layout(layout) & has_expected_field_count(layout)
            for layout in feed.layouts
        ]
    )
    return (
        F.when(~has_known_layout, "unknown kind of file")
        .when(F.isnull("fields"), "broken quotes")
        .when(~has_valid_field_count, "wrong number of fields")
    )


def _first_missing_reason(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(value.isNull(), f"unusable {name}") for name, value in values.items()),
        F.lit(None),
    )


def unparseable_reason(layout: Layout, **parsers: Parser) -> Column:
    """Return a reject reason naming the first column of a layout's record that parses to null, or null if none does."""
    return F.when(
        is_from_layout(layout), _first_missing_reason(_parse_columns(layout, parsers))
    )


def rejects(lines: DataFrame, feed: Feed, *reasons: Column) -> DataFrame:
    """Return malformed lines and records that match any of the extra `reasons`, each with its reject reason."""
    validated_df = with_pushdown_barrier(
        with_fields(lines, feed), reason=F.coalesce(malformed_reason(feed), *reasons)
    )
    return validated_df.filter(F.isnotnull("reason")).select(*REJECT_COLUMNS)


def split_records_and_rejects(
    lines: DataFrame,
    layout: Layout,
    parsers: Mapping[str, Parser],
    expected: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split the lines of a single-layout feed into parsed records and rejects in one pass.

    A record with a null in any `expected` column appears in both outputs. Only rejects keep the raw line.
    """
    parsed_df = with_pushdown_barrier(
        with_fields(lines, layout.feed),
        flaw=malformed_reason(layout.feed),
        **_parse_columns(layout, parsers),
    )
    reason = F.coalesce(
        "flaw", _first_missing_reason({column: F.col(column) for column in expected})
    )
    reject = F.when(F.isnotnull("reason"), F.struct(*REJECT_COLUMNS)).alias("reject")
    staged_df = materialize(
        parsed_df.withColumn("reason", reason).select(*parsers, "flaw", reject)
    )
    return staged_df.filter(F.isnull("flaw")).select(*parsers), drop_null_rows(
        staged_df, "reject"
    ).select("reject.*")
