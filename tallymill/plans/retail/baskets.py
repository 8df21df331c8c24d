"""Market basket analysis. Each order's basket is a set, so quantities and duplicates are ignored."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.cooccurrence import count_co_occurrences
from tallymill.plans.retail.sales import read_order_rows
from tallymill.storage.scratch import materialize


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, and compute their `lift`."""
    order_rows = read_order_rows(spark, data_dir, ("order_id", "product_id"))
    pairs = count_co_occurrences(
        order_rows, basket="order_id", item="product_id", min_count=min_orders
    )
    total_orders = order_rows.agg(F.count_distinct("order_id")).scalar()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("together").alias("orders_together"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (F.col("together").cast("double") * total_orders / lift_denominator).alias(
            "lift"
        ),
    )


def frequent_sub_category_sets(
    spark: SparkSession, data_dir: str, *, min_orders: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find sub-category itemsets that occur in at least `min_orders` orders with support >= 1 / `one_in`.

    FP-growth only extends itemsets that are already frequent, so a bulk order is never expanded into its
    subsets. Basket size is bounded by the number of sub-categories, regardless of the order's line count.
    """
    order_rows = read_order_rows(spark, data_dir, ("order_id", "sub_category"))
    baskets = materialize(
        order_rows.groupBy("order_id")
        .agg(F.collect_set("sub_category").alias("items"))
        .drop("order_id")
    )
    total_orders = baskets.count()
    min_count = max(min_orders, -(-total_orders // one_in))
    # FP-growth takes a support fraction and rounds the count up. Subtract 0.5 to guard against float error.
    min_support = min(1.0, (min_count - 0.5) / max(total_orders, 1))
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.array_join(F.sort_array("items"), "|").alias("sub_categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("orders"),
        (F.col("freq") / total_orders).alias("support"),
    )
