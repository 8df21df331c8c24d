"""Quantile-based RFM scoring of retail customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.measures import sum_as_double
from tallymill.operators.ordering import with_running_total
from tallymill.plans.retail.sales import read_order_rows
from tallymill.storage.scratch import materialize

SCORE_LEVELS = 5


def with_scores(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int = SCORE_LEVELS
) -> DataFrame:
    """Add a quantile score per measure: 1 + floor(num_buckets × rows with a strictly lower value / total rows).

    The score increases just above each value at which the cumulative row count reaches a bucket boundary.
    Only those few thresholds are collected, so the input rows are never sorted or joined.
    """
    measure_structs = [
        F.struct(F.lit(name), value.cast("double").alias("col2"))
        for name, value in measures.items()
    ]
    unpivoted = df.select(F.inline(F.array(*measure_structs)).alias("score", "value"))
    cumulative = with_running_total(
        unpivoted.groupBy("score", "value").count(), ["score", "value"], "count"
    )

    def bucket_index(row_count: Column) -> Column:
        return F.call_function(
            "div", row_count * (num_buckets * len(measures)), F.col("grand_total")
        )

    cumulative_count = F.col("running_total")
    increment = bucket_index(cumulative_count) - bucket_index(
        cumulative_count - F.col("count")
    )
    thresholds = (
        cumulative.select("score", "value", increment.alias("gain"))
        .filter(F.col("gain") > 0)
        .collect()
    )

    scores = dict.fromkeys(measures, F.lit(1))
    for threshold in thresholds:
        scores[threshold.score] += F.when(
            measures[threshold.score] > threshold.value, threshold.gain
        ).otherwise(0)
    return df.withColumns(scores)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, order frequency and profit.

    Recency is relative to the latest order date across all customers. Tied values get the same score.
    """
    order_rows = read_order_rows(
        spark, data_dir, ("customer_id", "order_date"), ("order_id", "profit")
    )
    customers = materialize(
        order_rows.groupBy("customer_id").agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            F.count_distinct("order_id").alias("orders"),
            sum_as_double("profit").alias("total_profit"),
        )
    )
    measures = {
        "recency_score": F.col("last_day"),
        "frequency_score": F.col("orders"),
        "profit_score": F.col("total_profit"),
    }
    recency_days = customers.agg(F.max("last_day")).scalar() - F.col("last_day")
    return with_scores(customers, measures).select(
        "customer_id",
        recency_days.alias("recency_days"),
        "orders",
        "total_profit",
        *measures,
    )
