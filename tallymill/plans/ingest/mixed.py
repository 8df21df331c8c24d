"""Run the order join and both title rankings on directories whose file names do not identify the record type.

Lines are routed by field count and then parsed as the matching record type. As a known limitation, ambiguous field
counts are misclassified: a member line is parsed as a viewing, and an order without a comment is rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.concurrency import run_concurrently
from tallymill.functions.measures import sum_or_zero
from tallymill.plans.exports.rankings import cost_per_viewing_hour, top_titles_by_hours
from tallymill.plans.ingest.routing import ROUTES, route_lines
from tallymill.plans.orders.customer_orders import customer_order_comments
from tallymill.plans.retail.totals import REJECTS_FOLDER
from tallymill.sinks.text import write_tsv
from tallymill.sources.constants import create_literal_df
from tallymill.sources.layouts import (
    CUSTOMERS,
    ORDER_FEED,
    ORDERS,
    TITLES,
    VIEWING_FEED,
    VIEWINGS,
    Feed,
    Layout,
)
from tallymill.sources.lines import ROUTE_COLUMN, is_routed, read_feed
from tallymill.sources.records import malformed_reason, rejects, with_fields
from tallymill.sources.tables import read_table, table_path
from tallymill.storage.files import join
from tallymill.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


class _Job(NamedTuple):
    query: Callable[[SparkSession, str], DataFrame]
    facts: Layout
    dimension: Layout


_JOBS = (
    _Job(customer_order_comments, ORDERS, CUSTOMERS),
    _Job(top_titles_by_hours, VIEWINGS, TITLES),
    _Job(cost_per_viewing_hour, VIEWINGS, TITLES),
)


def _sort_out(
    spark: SparkSession, data_dir: str, staging: str, target: str, feed: Feed
) -> dict[str, int]:
    """Stage a feed's lines under names such as `orders/<file>`, write its rejects, and return record counts by type."""
    routes = ROUTES[feed.table]
    lines = read_feed(spark, data_dir, feed.table)
    record_type = F.substring_index("file_name", "/", 1)
    if is_routed(spark, data_dir):
        lines = lines.filter(record_type.isin(*routes.values()))
    routed = route_lines(lines, feed, routes).withColumn(
        "file_name", F.concat_ws("/", ROUTE_COLUMN, "file_name")
    )
    routed.select(*lines.columns).write.parquet(table_path(staging, feed.table))

    staged = read_table(spark, staging, feed.table)
    write_tsv(rejects(staged, feed), join(target, REJECTS_FOLDER, feed.table))
    counts = dict(
        with_fields(staged, feed)
        .filter(malformed_reason(feed).isNull())
        .groupBy(record_type)
        .count()
        .collect()
    )
    for missing_type in sorted(set(routes.values()) - set(counts)):
        log.warning("%s has no %s records", data_dir, missing_type)
    return counts


def _write_result(
    spark: SparkSession, staging: str, target: str, job: _Job
) -> tuple[int, float | None]:
    """Write a job's result and return its row count and total watch hours (None unless it is a ranking)."""
    result = materialize(job.query(spark, staging))
    output_dir = join(target, job.query.__name__)
    if "rank" not in result.columns:
        write_tsv(result, output_dir)
        return result.count(), None
    write_tsv(result.orderBy("rank"), output_dir)
    return tuple(result.agg(F.count("*"), sum_or_zero("watch_hours")).first())


def run_mixed_folder_jobs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the order join and both title rankings on arbitrarily named mixed files, and return a manifest.

    The input can be a data directory, a single directory of text files, or the output of `route_by_field_count`.
    Each job writes to a subdirectory named after it, and lines that no job can use go to `_rejected`. If `target`
    is omitted, output is written to a scratch directory.
    """
    staging, target = new_scratch_path(spark), target or new_scratch_path(spark)
    staging_tasks = [
        partial(_sort_out, spark, data_dir, staging, target, feed)
        for feed in (ORDER_FEED, VIEWING_FEED)
    ]
    record_counts = {
        record_type: count
        for counts in run_concurrently(spark, staging_tasks)
        for record_type, count in counts.items()
    }
    results = run_concurrently(
        spark, [partial(_write_result, spark, staging, target, job) for job in _JOBS]
    )
    manifest = [
        (
            job.query.__name__,
            record_counts.get(job.facts.name, 0),
            record_counts.get(job.dimension.name, 0),
            *result,
        )
        for job, result in zip(_JOBS, results)
    ]
    schema = "job string, fact_records bigint, dimension_records bigint, output_rows bigint, watch_hours double"
    return create_literal_df(spark, manifest, schema)
