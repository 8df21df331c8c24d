"""Sales reports over the typed order rows. Duplicate rows and returns are included; strings are trimmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.measures import sum_or_zero
from tallymill.functions.parsing import short_date, trim
from tallymill.operators.aggregates import add_up, cast_decimals_to_double, sum_by
from tallymill.operators.filters import drop_null_rows, with_required_columns
from tallymill.operators.ranking import top_n_per_group
from tallymill.sources.constants import create_literal_df
from tallymill.sources.schemas import SALE
from tallymill.sources.tables import read_table


def read_order_rows(
    spark: SparkSession,
    data_dir: str,
    required_columns: tuple[str, ...],
    optional_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Read the given order columns, dropping rows with a null in any required column and trimming strings."""
    order_rows = read_table(spark, data_dir, "store_order_rows")
    columns = [
        trim(name).alias(name) if SALE[name] == "string" else name
        for name in required_columns + optional_columns
    ]
    return drop_null_rows(order_rows, *required_columns).select(*columns)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, profit and distinct orders by year, region, state and category, with subtotals.

    `level` is the number of columns that a row is grouped by, from 4 down to 0 for the grand total. It
    distinguishes a subtotal from a group with a null key.
    """
    dimensions = ["order_year", "region", "state", "category"]
    order_rows = read_order_rows(
        spark,
        data_dir,
        (),
        ("order_date", *dimensions[1:], "order_id", "sales", "profit"),
    )
    totals = (
        order_rows.withColumn("order_year", F.year("order_date"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.count_distinct("order_id").alias("orders"),
            sum_or_zero("sales").alias("total_sales"),
            sum_or_zero("profit").alias("total_profit"),
        )
    )
    # Spark's rollup emits no grand total for empty input, so union in an all-zero row.
    zero_row = create_literal_df(
        spark,
        [(0, 0, 0, 0)],
        "level int, orders int, total_sales int, total_profit int",
    )
    return cast_decimals_to_double(
        add_up(
            totals.unionByName(zero_row, allowMissingColumns=True),
            ["level", *dimensions],
        )
    )


def top_products_per_state(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Rank the best-selling products of each category in each state."""
    keys = ("state", "category", "product_id")
    order_rows = read_order_rows(spark, data_dir, (*keys, "sales"), ("profit",))
    totals = sum_by(order_rows, keys, total_sales="sales", total_profit="profit")
    return cast_decimals_to_double(
        top_n_per_group(
            totals, ["state", "category"], [F.desc("total_sales"), "product_id"], n
        )
    )


def moving_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per category, with 7-day rolling and year-to-date sums and sales 364 days earlier.

    The windows run over daily totals, so each window partition has at most one row per calendar day.
    """
    order_rows = read_order_rows(spark, data_dir, ("order_date", "category", "sales"))
    daily_sales = sum_by(order_rows, ["order_date", "category"], total_sales="sales")
    category_window = Window.partitionBy("category").orderBy("day")
    ytd_window = Window.partitionBy("category", F.year("order_date")).orderBy("day")
    sales_sum = F.sum("total_sales")
    rolling_sales = daily_sales.withColumn("day", F.unix_date("order_date")).select(
        *daily_sales.columns,
        sales_sum.over(category_window.rangeBetween(-6, 0)).alias("sales_7d"),
        sales_sum.over(ytd_window).alias("sales_ytd"),
        sales_sum.over(category_window.rangeBetween(-364, -364)).alias(
            "sales_year_before"
        ),
    )
    return cast_decimals_to_double(rolling_sales)


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum shipping delay per ship mode and region.

    Rows whose ship date is missing, unparseable or before the order date are excluded. Delays are whole
    days, so exact percentiles are computed from a small histogram instead of by sorting the rows.
    """
    keys = ("ship_mode", "region")
    order_rows = read_order_rows(spark, data_dir, ("order_date", "ship_date"), keys)
    delays = with_required_columns(
        order_rows, days=F.datediff(short_date("ship_date"), "order_date")
    ).filter(F.col("days") >= 0)
    line_count = F.col("count")
    window = Window.partitionBy(*keys)
    histogram = delays.groupBy(*keys, "days").count()
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(line_count).over(window.orderBy("days")),
            "all": F.sum(line_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("all") * percent, F.col("days"))
        )

    return cumulative.groupBy(*keys).agg(
        F.sum(line_count).alias("lines"),
        (F.sum(line_count * F.col("days")) / F.sum(line_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )
