"""Grouped totals computed directly from the raw retail CSV files.

String keys are trimmed and matched exactly; an empty key forms its own group. Returns and duplicate
records are included. Amounts are summed as decimals, so totals do not depend on row order.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.formatting import exact, format_label, format_order_stats
from tallymill.functions.measures import sum_or_zero
from tallymill.functions.parsing import number, short_date, trim
from tallymill.operators.aggregates import cast_decimals_to_double, sum_by
from tallymill.operators.filters import drop_null_rows
from tallymill.sinks.text import write_tsv
from tallymill.sources.layouts import RETAIL_FEED, SALES
from tallymill.sources.lines import read_lines
from tallymill.sources.records import Parser, read_records, split_records_and_rejects
from tallymill.storage.files import join

log = logging.getLogger(__name__)

# Output labels use the same date format as the input files.
LABEL_DATE_FORMAT = "M/d/yy"
REJECTS_FOLDER = "_rejected"

_PARSERS = {
    "order_date": short_date,
    "sales": number,
    "quantity": number,
    "discount": number,
    "profit": number,
}


def _get_parsers(columns: Iterable[str]) -> dict[str, Parser]:
    return {name: _PARSERS.get(name, trim) for name in columns}


def read_sales(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the retail records and parse the given columns. Unparseable amounts and dates become null."""
    return read_records(spark, source, SALES, **_get_parsers(columns))


def sum_profit(sales: DataFrame, key: str = "customer_name") -> DataFrame:
    """Compute `total_profit` per key, excluding records with a null profit."""
    return sum_by(drop_null_rows(sales, "profit"), [key], total_profit="profit")


def sum_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute `total_sales` grouped by `keys`, excluding records with a null sales amount."""
    return sum_by(drop_null_rows(sales, "sales"), keys, total_sales="sales")


def compute_product_stats(sales: DataFrame, key: str = "order_id") -> DataFrame:
    """Compute `distinct_products` and `total_quantity` per key.

    A record with a null quantity contributes to neither measure, but its key still appears in the output.
    """
    product_with_quantity = F.when(F.isnotnull("quantity"), F.col("product_id"))
    return sales.groupBy(key).agg(
        F.count_distinct(product_with_quantity).alias("distinct_products"),
        sum_or_zero("quantity").alias("total_quantity"),
    )


def profit_by_customer(
    spark: SparkSession, source: str, *, key: str = "customer_name"
) -> DataFrame:
    """Sum profit per customer name. Customers with the same name are merged unless `key` is `customer_id`."""
    return cast_decimals_to_double(
        sum_profit(read_sales(spark, source, key, "profit"), key)
    )


def _compute_daily_sales(spark: SparkSession, source: str, key: str) -> DataFrame:
    return cast_decimals_to_double(
        sum_sales(
            read_sales(spark, source, "order_date", key, "sales"), "order_date", key
        )
    )


def sales_by_date_state(spark: SparkSession, source: str) -> DataFrame:
    """Sum sales per order date and state. Unparseable dates are grouped under a null date."""
    return _compute_daily_sales(spark, source, "state")


def sales_by_date_postal_code(spark: SparkSession, source: str) -> DataFrame:
    """Sum sales per order date and postal code. Postal codes stay strings, so `01000` differs from `1000`."""
    return _compute_daily_sales(spark, source, "postal_code")


def sales_by_date_category(spark: SparkSession, source: str) -> DataFrame:
    """Sum sales per order date and product category."""
    return _compute_daily_sales(spark, source, "category")


def order_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distinct product count and total quantity per order."""
    return cast_decimals_to_double(
        compute_product_stats(
            read_sales(spark, source, "order_id", "product_id", "quantity")
        )
    )


def read_for_jobs(
    spark: SparkSession, source: str, jobs: Sequence[RetailJob]
) -> tuple[DataFrame, DataFrame]:
    """Parse the source once and return `(records, rejects)`. Rejects are lines that at least one job cannot use."""
    parsers = _get_parsers(column for job in jobs for column in job.columns)
    lines = read_lines(spark, source, RETAIL_FEED.table, numbered=True)
    return split_records_and_rejects(
        lines, SALES, parsers, expected=[job.measure for job in jobs]
    )


def write_rejects(rejects: DataFrame, target: str) -> None:
    """Write the rejected lines with their rejection reasons, and log the count if there are any."""
    write_tsv(rejects, target)
    if reject_count := rejects.count():
        log.warning(
            "%d lines are malformed or have an unreadable number; see %s",
            reject_count,
            target,
        )


@dataclass(frozen=True)
class RetailJob:
    """An aggregation job with text output. `render` converts records with `columns` to `(key, value)` strings."""

    name: str
    keys: tuple[str, ...]
    measure: str
    render: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, self.measure)

    def write(self, sales: DataFrame, target: str) -> None:
        """Write `key<TAB>value` lines, sorted by key in byte order."""
        write_tsv(self.render(sales).orderBy("key"), target)

    def run(self, spark: SparkSession, source: str, target: str) -> None:
        """Write the totals to `target` and the rejected lines to a subdirectory of it."""
        sales, rejects = read_for_jobs(spark, source, [self])
        self.write(sales, target)
        write_rejects(rejects, join(target, REJECTS_FOLDER))


def _render_profit(sales: DataFrame) -> DataFrame:
    return (
        sum_profit(sales)
        .select("customer_name", exact("total_profit"))
        .toDF("key", "value")
    )


def _render_daily_sales(sales: DataFrame, key: str) -> DataFrame:
    composite_key = format_label(
        "|", F.date_format("order_date", LABEL_DATE_FORMAT), key
    )
    return (
        sum_sales(sales, "order_date", key)
        .select(composite_key, exact("total_sales"))
        .toDF("key", "value")
    )


def _render_order_stats(sales: DataFrame) -> DataFrame:
    stats_label = format_order_stats("distinct_products", "total_quantity")
    return (
        compute_product_stats(sales)
        .select("order_id", stats_label)
        .toDF("key", "value")
    )


def _make_daily_sales_job(key: str) -> RetailJob:
    return RetailJob(
        f"sales_by_date_{key}",
        ("order_date", key),
        "sales",
        partial(_render_daily_sales, key=key),
    )


PROFIT_JOB = RetailJob(
    "profit_by_customer", ("customer_name",), "profit", _render_profit
)
STATE_JOB = _make_daily_sales_job("state")
POSTAL_CODE_JOB = _make_daily_sales_job("postal_code")
CATEGORY_JOB = _make_daily_sales_job("category")
ORDER_JOB = RetailJob(
    "order_stats", ("order_id", "product_id"), "quantity", _render_order_stats
)
JOBS = {
    job.name: job
    for job in (PROFIT_JOB, STATE_JOB, POSTAL_CODE_JOB, CATEGORY_JOB, ORDER_JOB)
}


def write_profit_by_customer(spark: SparkSession, source: str, target: str) -> None:
    """Write the profit per customer as `name<TAB>total`."""
    PROFIT_JOB.run(spark, source, target)


def write_sales_by_date_state(spark: SparkSession, source: str, target: str) -> None:
    """Write the sales per date and state as `date|state<TAB>total`."""
    STATE_JOB.run(spark, source, target)


def write_sales_by_date_postal_code(
    spark: SparkSession, source: str, target: str
) -> None:
    """Write the sales per date and postal code as `date|postal code<TAB>total`."""
    POSTAL_CODE_JOB.run(spark, source, target)


def write_sales_by_date_category(spark: SparkSession, source: str, target: str) -> None:
    """Write the sales per date and category as `date|category<TAB>total`."""
    CATEGORY_JOB.run(spark, source, target)


def write_order_stats(spark: SparkSession, source: str, target: str) -> None:
    """Write each order's distinct product count and total quantity as `order id<TAB>label`."""
    ORDER_JOB.run(spark, source, target)
