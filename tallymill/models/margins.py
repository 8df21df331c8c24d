"""Linear regression of profit margin on discount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.filters import filter_positive
from tallymill.plans.retail.sales import read_order_rows

# Slopes at or above this are treated as not decreasing, and have no break-even discount.
FLAT_SLOPE_THRESHOLD = -0.000001


def discount_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount per sub-category, and compute the break-even discount.

    The least-squares fit is computed from running moments, in one pass with map-side aggregation.
    Sub-categories with fewer than two distinct discounts are dropped.
    """
    orders_df = filter_positive(
        read_order_rows(
            spark, data_dir, ("sub_category", "discount", "profit", "sales")
        ),
        "sales",
    )
    margin = F.col("profit").cast("double") / F.col("sales").cast("double")
    discount = F.col("discount").cast("double")
    regressions_df = orders_df.groupBy("sub_category").agg(
        F.count("*").alias("rows_used"),
        F.regr_intercept(margin, discount).alias("intercept"),
        F.regr_slope(margin, discount).alias("slope"),
        (F.min("discount") < F.max("discount")).alias("varies"),
    )
    break_even = F.when(
        F.col("slope") < FLAT_SLOPE_THRESHOLD, -F.col("intercept") / F.col("slope")
    )
    return (
        regressions_df.filter("varies")
        .drop("varies")
        .withColumn("break_even_discount", break_even)
    )
