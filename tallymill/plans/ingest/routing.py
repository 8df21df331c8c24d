"""Route the lines of a mixed input directory to tables by field count.

The other jobs route by file name, which is safer: member and location lines have the same field count as
viewings, and an order with an empty comment has the same count as a customer. `misrouted` flags mismatches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.filters import with_pushdown_barrier
from tallymill.plans.ingest.audit import transform_feeds
from tallymill.sources.layouts import FEEDS, ORDER_FEED, VIEWING_FEED, Feed
from tallymill.sources.lines import ROUTE_COLUMN
from tallymill.sources.records import is_data_line

IGNORED = "ignored"

# Maps feed -> field count -> destination table.
Routes = Mapping[str, Mapping[int, str]]
ROUTES: Routes = {
    ORDER_FEED.table: {8: "customers", 9: "orders"},
    VIEWING_FEED.table: {10: "viewings", 11: "titles"},
}


def route_lines(
    lines: DataFrame, feed: Feed, table_by_field_count: Mapping[int, str]
) -> DataFrame:
    """Return the data lines with `field_count`, `routed_to` (destination table) and `misrouted` columns."""
    data_lines = with_pushdown_barrier(
        lines.filter(is_data_line(feed)),
        field_count=feed.dialect.count_fields(F.col("line")),
    )
    route_cases = [
        F.when(F.col("field_count") == int(count), table)
        for count, table in table_by_field_count.items()
    ]
    route = F.col("routed_to")
    return data_lines.withColumn(
        "routed_to", F.coalesce(*route_cases, F.lit(IGNORED))
    ).withColumn(
        "misrouted", (route != IGNORED) & ~F.col("file_name").startswith(route)
    )


def _read_routed_lines(spark: SparkSession, data_dir: str, routes: Routes) -> DataFrame:
    feeds = [feed for feed in FEEDS if feed.table in routes]
    return transform_feeds(
        spark,
        data_dir,
        feeds,
        lambda lines, feed: route_lines(lines, feed, routes[feed.table]),
    )


def route_by_field_count(
    spark: SparkSession, data_dir: str, *, routes: Routes = ROUTES
) -> DataFrame:
    """Route each line to a table by field count, and flag lines whose file name does not match that table."""
    return _read_routed_lines(spark, data_dir, routes).select(
        "source", "record_no", "field_count", "routed_to", "misrouted"
    )


def write_route_by_field_count(
    spark: SparkSession, data_dir: str, target: str, *, routes: Routes = ROUTES
) -> None:
    """Write each line, unchanged, to the `routed_to=<table>` partition for its field count.

    Line order is preserved because it determines the latest version of a record. The output is valid job input.
    """
    sorted_lines = _read_routed_lines(spark, data_dir, routes).orderBy(
        ROUTE_COLUMN, "source", "record_no"
    )
    sorted_lines.select(ROUTE_COLUMN, "line").write.partitionBy(ROUTE_COLUMN).text(
        str(target)
    )
