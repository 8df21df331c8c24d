"""Streaming jobs over raw text lines: word counts, daily sales, and the order-customer join."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import integer, number, short_date, trim
from tallymill.operators.aggregates import add_up, cast_decimals_to_double, sum_by
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import join_many_to_many, apply_bloom_filter
from tallymill.operators.words import extract_words
from tallymill.plans.orders.customer_orders import JOIN_KEY, with_customer_key
from tallymill.plans.text.counts import CORPUS_TABLE, MIN_WORD_COUNT
from tallymill.sources.layouts import CUSTOMERS, ORDER_FEED, ORDERS, RETAIL_FEED, SALES
from tallymill.sources.records import parse_records, rejects, unparseable_reason
from tallymill.storage.scratch import materialize
from tallymill.storage.store import TableChange, Store
from tallymill.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

WORD_COUNTS_TABLE = "word_counts"
DAILY_SALES_TABLE = "daily_sales"
QUARANTINE_TABLE = "quarantine"
ORDER_COMMENTS_TABLE = "order_comments"
CUSTOMERS_TABLE = "customers"
ORDERS_TABLE = "orders"


def stream_word_count(
    spark: SparkSession,
    source: str,
    store_path: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of long, frequent words, after normalization, as text arrives.

    The streaming state tracks all words. A word is upserted into the table once its count reaches `MIN_WORD_COUNT`.
    """
    job = StreamJob(spark, store_path, pace)
    counts_df = (
        extract_words(job.read_lines(source, CORPUS_TABLE)).groupBy("word").count()
    )
    frequent_words_df = counts_df.filter(F.col("count") >= MIN_WORD_COUNT)
    job.run(
        frequent_words_df,
        lambda updates_df: [job.store.upsert(WORD_COUNTS_TABLE, updates_df, ["word"])],
        "update",
    )
    return job.store.read(WORD_COUNTS_TABLE)


def stream_sales_by_date_category(
    spark: SparkSession,
    source: str,
    store_path: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate incoming retail lines into stored daily sales per category, and quarantine invalid lines."""
    job = StreamJob(spark, store_path, pace)
    keys = ["order_date", "category"]

    def compute_changes(lines_df: DataFrame) -> list[TableChange]:
        lines_df = job.numbered(lines_df)
        sales_df = drop_null_rows(
            parse_records(
                lines_df, SALES, order_date=short_date, category=trim, sales=number
            ),
            "sales",
        )
        batch_totals_df = sum_by(sales_df, keys, records=F.lit(1), total_sales="sales")
        return [
            job.store.merge(
                DAILY_SALES_TABLE, batch_totals_df, keys, partial(add_up, keys=keys)
            ),
            job.store.append(
                QUARANTINE_TABLE,
                rejects(lines_df, RETAIL_FEED, unparseable_reason(SALES, sales=number)),
            ),
        ]

    job.run(job.read_lines(source, RETAIL_FEED.table), compute_changes)
    return cast_decimals_to_double(job.store.read(DAILY_SALES_TABLE))


def _join_incrementally(store: Store, lines_df: DataFrame) -> list[TableChange]:
    """Return changes that append a batch's customers and orders, plus the joined rows with at least one new side."""
    customers_df = with_customer_key(
        parse_records(lines_df, CUSTOMERS, c_custkey=integer, c_name=trim), "c_custkey"
    ).select(
        JOIN_KEY,
        "file_name",
        F.col("record_no").alias("customer_record_no"),
        F.col("c_name").alias("customer_name"),
    )
    orders_df = with_customer_key(
        parse_records(lines_df, ORDERS, o_custkey=integer, o_comment=trim), "o_custkey"
    ).select(
        JOIN_KEY,
        "file_name",
        F.col("record_no").alias("order_record_no"),
        F.col("o_comment").alias("order_comment"),
    )
    customers_df, orders_df = materialize(customers_df), materialize(orders_df)

    def join_customers(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
        joined_df = join_many_to_many(
            orders_df.drop("file_name"), customers_df.drop("file_name"), JOIN_KEY
        )
        return joined_df.select(
            "customer_record_no", "order_record_no", "customer_name", "order_comment"
        )

    if ORDER_COMMENTS_TABLE in store:
        existing_customers_df = apply_bloom_filter(
            store.read(CUSTOMERS_TABLE), orders_df.select(JOIN_KEY)
        )
        existing_orders_df = apply_bloom_filter(
            store.read(ORDERS_TABLE), customers_df.select(JOIN_KEY)
        )
        joined_df = join_customers(
            orders_df, customers_df.union(existing_customers_df)
        ).union(join_customers(existing_orders_df, customers_df))
    else:
        joined_df = join_customers(orders_df, customers_df)
    new_rows_by_table = {
        CUSTOMERS_TABLE: customers_df,
        ORDERS_TABLE: orders_df,
        ORDER_COMMENTS_TABLE: joined_df,
    }
    return [store.append(table, df) for table, df in new_rows_by_table.items()]


def stream_customer_order_comments(
    spark: SparkSession,
    source: str,
    store_path: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally join orders to customers, regardless of arrival order or the delay between them.

    Both sides are persisted in stored tables, along with each record's source file. This lets every batch salt its
    own skewed customer keys, whereas the state partitioning of a stream-stream join would be fixed.
    """
    job = StreamJob(spark, store_path, pace)
    job.run(
        job.read_lines(source, ORDER_FEED.table),
        lambda lines_df: _join_incrementally(job.store, job.numbered(lines_df)),
    )
    return job.store.read(ORDER_COMMENTS_TABLE)
