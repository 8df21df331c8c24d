"""Intermediate stages of the customer-order join, exposed as standalone queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import join_many_to_many
from tallymill.plans.orders.customer_orders import JOIN_KEY, read_customers, read_orders
from tallymill.sources.layouts import ORDERS
from tallymill.sources.records import read_fields


def order_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return all fields of every order record as trimmed strings."""
    return read_fields(spark, source, ORDERS)


def matching_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the record numbers of each matched customer and order, to trace duplicate rows in the join."""
    customers = read_customers(spark, source, numbered=True)
    orders = read_orders(spark, source, numbered=True)
    return join_many_to_many(
        orders.select(JOIN_KEY, F.col("record_no").alias("order_record_no")),
        customers.select(JOIN_KEY, F.col("record_no").alias("customer_record_no")),
        JOIN_KEY,
    )
