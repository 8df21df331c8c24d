"""Line-level audits of delimited input files, to run before or alongside the jobs that read them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import is_blank
from tallymill.operators.aggregates import union_with_tag
from tallymill.operators.filters import with_pushdown_barrier
from tallymill.sources.layouts import FEEDS, Feed
from tallymill.sources.lines import read_feed
from tallymill.sources.records import is_data_line, is_header, malformed_reason


def audit_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count each file's lines by category, and its records that duplicate an earlier record in the feed."""
    category = (
        F.when(is_blank("line"), "blank_lines")
        .when(is_header(feed.header_prefixes), "header_lines")
        .when(F.isnull(malformed_reason(feed)), "records")
        .otherwise("malformed_lines")
    )
    categories = ("blank_lines", "header_lines", "records", "malformed_lines")
    classified = with_pushdown_barrier(
        with_pushdown_barrier(lines, fields=feed.dialect.split(F.col("line"))),
        kind=category,
    )
    counts = classified.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        *(F.count_if(F.col("kind") == name).alias(name) for name in categories),
    )
    # Partial aggregation collapses duplicates before the shuffle; only the first occurrence's file is needed.
    first_occurrence_counts = (
        classified.filter(F.col("kind") == "records")
        .groupBy("line")
        .agg(F.min_by("file_name", "record_no").alias("file_name"))
        .groupBy("file_name")
        .count()
    )
    duplicate_count = F.col("records") - F.zeroifnull("count")
    return counts.join(first_occurrence_counts, "file_name", "left").select(
        *counts.columns, duplicate_count.alias("repeated_records")
    )


def transform_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Apply `transform` to each feed's numbered lines and union the results, with the feed name in `source`."""
    return union_with_tag(
        {
            feed.table: transform(read_feed(spark, data_dir, feed.table), feed)
            for feed in feeds
        },
        "source",
    )


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, header and malformed lines, records and duplicates in each delimited file."""
    return transform_feeds(spark, data_dir, FEEDS, audit_lines)


def data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of all delimited files, excluding blank lines and headers."""
    return transform_feeds(
        spark, data_dir, FEEDS, lambda lines, feed: lines.filter(is_data_line(feed))
    )
