"""Intermediate stages and variants of the retail totals, exposed as standalone queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import cast_decimals_to_double
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.ranking import top_n
from tallymill.plans.retail import totals
from tallymill.sources.layouts import SALES
from tallymill.sources.records import read_fields


def sale_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return all fields of every retail record as unquoted, trimmed strings."""
    return read_fields(spark, source, SALES)


def order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return each retail record's order ID, product ID and quantity as strings, including unparseable values."""
    return read_fields(spark, source, SALES, "order_id", "product_id", "quantity")


def readable_profits(spark: SparkSession, source: str) -> DataFrame:
    """Return the records that contribute to the profit totals: those with a valid numeric profit."""
    columns = "order_id", "customer_name", "profit"
    return cast_decimals_to_double(
        drop_null_rows(totals.read_sales(spark, source, *columns), "profit").select(
            *columns
        )
    )


def profit_by_customer_id(spark: SparkSession, source: str) -> DataFrame:
    """Sum profit per customer ID, so customers with the same name are not merged."""
    return totals.profit_by_customer(spark, source, key="customer_id")


def most_profitable_customers(
    spark: SparkSession, source: str, *, n: int = 100
) -> DataFrame:
    """Rank the `n` customers with the highest total profit."""
    return top_n(
        profit_by_customer_id(spark, source), [F.desc("total_profit"), "customer_id"], n
    )


def least_profitable_customers(
    spark: SparkSession, source: str, *, n: int = 100
) -> DataFrame:
    """Rank the `n` customers with the lowest total profit, largest losses first."""
    return top_n(
        profit_by_customer_id(spark, source), ["total_profit", "customer_id"], n
    )


def sales_by_state_category(spark: SparkSession, source: str) -> DataFrame:
    """Sum sales per state and product category across all dates."""
    sales = totals.read_sales(spark, source, "state", "category", "sales")
    return cast_decimals_to_double(totals.sum_sales(sales, "state", "category"))


def customer_product_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distinct product count and total quantity per customer."""
    sales = totals.read_sales(spark, source, "customer_id", "product_id", "quantity")
    return cast_decimals_to_double(totals.compute_product_stats(sales, "customer_id"))


def _render_job(spark: SparkSession, source: str, job: totals.RetailJob) -> DataFrame:
    return job.render(totals.read_sales(spark, source, *job.columns))


def labelled_state_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return sales per date and state in the text output format: `date|state` and an exact total."""
    return _render_job(spark, source, totals.STATE_JOB)


def labelled_order_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's statistics in the text output format."""
    return _render_job(spark, source, totals.ORDER_JOB)
