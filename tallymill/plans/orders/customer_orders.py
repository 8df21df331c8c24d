"""Join customer and order records. Join keys are compared as integers, so `007` matches `7`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.measures import sum_as_double
from tallymill.functions.parsing import integer, iso_date, number, trim
from tallymill.operators.aggregates import get_latest_records, union_with_tag
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import join_many_to_many, join_dimension, measured
from tallymill.operators.ordering import with_row_number
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.words import extract_words
from tallymill.sinks.text import write_tsv
from tallymill.sources.layouts import CUSTOMERS, ORDERS
from tallymill.sources.records import Parser, read_records

JOIN_KEY = "customer_key"


def with_customer_key(records: DataFrame, key_column: str) -> DataFrame:
    """Rename `key_column` to the shared join key and drop records where it is null."""
    return drop_null_rows(records.withColumnRenamed(key_column, JOIN_KEY), JOIN_KEY)


def read_customers(
    spark: SparkSession, source: str, *, numbered: bool = False, **parsers: Parser
) -> DataFrame:
    """Read customer records with a non-null `customer_key`, plus the columns named in `parsers`."""
    records = read_records(
        spark, source, CUSTOMERS, numbered=numbered, c_custkey=integer, **parsers
    )
    return with_customer_key(records, "c_custkey")


def read_orders(
    spark: SparkSession, source: str, *, numbered: bool = False, **parsers: Parser
) -> DataFrame:
    """Read order records with a non-null `customer_key`, plus the columns named in `parsers`."""
    records = read_records(
        spark, source, ORDERS, numbered=numbered, o_custkey=integer, **parsers
    )
    return with_customer_key(records, "o_custkey")


def _join_comments_to_customers(spark: SparkSession, source: str) -> DataFrame:
    customers = read_customers(spark, source, c_name=trim).select(
        JOIN_KEY, F.col("c_name").alias("customer_name")
    )
    orders = read_orders(spark, source, o_comment=trim).select(
        JOIN_KEY, F.col("o_comment").alias("order_comment")
    )
    return join_many_to_many(orders, customers, JOIN_KEY).select(
        JOIN_KEY, "customer_name", "order_comment"
    )


def customer_order_comments(spark: SparkSession, source: str) -> DataFrame:
    """Join each order's comment to its customer's name.

    Nothing is deduplicated: m customer records and n orders with the same key produce m × n rows.
    """
    return _join_comments_to_customers(spark, source).drop(JOIN_KEY)


def customer_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the orders of every customer, including customers with no orders."""
    customers = read_customers(spark, source, numbered=True, c_name=trim)
    orders = read_orders(spark, source, o_totalprice=number, o_orderdate=iso_date)
    order_totals = orders.groupBy(JOIN_KEY).agg(
        F.count("*").alias("orders"),
        sum_as_double("o_totalprice").alias("total_price"),
        F.max("o_orderdate").alias("last_order_date"),
    )
    customer_names = get_latest_records(
        customers, JOIN_KEY, F.col("c_name").alias("customer_name")
    )
    return customer_names.join(order_totals, JOIN_KEY, "left").fillna(
        0, ["orders", "total_price"]
    )


def comment_words_by_segment(
    spark: SparkSession, source: str, *, n: int = 20
) -> DataFrame:
    """Rank the most frequent normalized words in the order comments of each market segment."""
    customers = read_customers(spark, source, numbered=True, c_mktsegment=trim)
    segments = get_latest_records(
        customers, JOIN_KEY, F.col("c_mktsegment").alias("market_segment")
    )
    comments = read_orders(spark, source, o_comment=trim).select(JOIN_KEY, "o_comment")
    words = extract_words(
        join_dimension(comments, measured(segments), JOIN_KEY, costly=True), "o_comment"
    )
    word_counts = words.groupBy("market_segment", "word").count()
    return top_n_per_group(
        word_counts, ["market_segment"], [F.desc("count"), "word"], n
    )


def _read_tagged_records(spark: SparkSession, source: str) -> DataFrame:
    customers = read_customers(spark, source, numbered=True, c_name=trim)
    orders = read_orders(spark, source, numbered=True, o_comment=trim)
    records_by_tag = {
        "C": customers.select(JOIN_KEY, F.col("c_name").alias("payload"), "record_no"),
        "O": orders.select(JOIN_KEY, F.col("o_comment").alias("payload"), "record_no"),
    }
    return union_with_tag(records_by_tag, "tag")


def _customer_first_sort_order() -> list[Column]:
    return [F.col(JOIN_KEY).cast("string"), F.col("tag"), F.col("record_no")]


def union_tagged_sources(spark: SparkSession, source: str) -> DataFrame:
    """Union customers (`C`, name) and orders (`O`, comment), numbered so each customer precedes its orders.

    Keys are sorted as strings, so 149 comes before 25.
    """
    return with_row_number(
        _read_tagged_records(spark, source), _customer_first_sort_order()
    )


def write_customer_order_comments(
    spark: SparkSession, source: str, target: str, *, by_key: bool = False
) -> None:
    """Write each order's customer name and comment as `name<TAB>comment`.

    Output is unordered unless `by_key` is set, which sorts by customer key as a string.
    """
    comments = _join_comments_to_customers(spark, source)
    if by_key:
        comments = comments.orderBy(
            F.col(JOIN_KEY).cast("string"), "customer_name", "order_comment"
        )
    write_tsv(comments.drop(JOIN_KEY), target)


def write_union_tagged_sources(spark: SparkSession, source: str, target: str) -> None:
    """Write each customer followed by its orders, as tag, key, name or comment, and record number."""
    write_tsv(
        _read_tagged_records(spark, source).orderBy(*_customer_first_sort_order()),
        target,
    )
