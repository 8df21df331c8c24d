"""Approximate audience sizes and quantiles using mergeable sketches, with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import task_group_key
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import join_dimension
from tallymill.operators.ordering import with_row_number
from tallymill.plans.viewing import star
from tallymill.storage.store import Store

# 2^13 HyperLogLog registers (4 KB) give a standard error of about 1.2%.
HLL_LOG_SIZE = 13
# 2^14 retained hashes keep an intersection's standard error under 0.8% of the union.
THETA_LOG_SIZE = 14
# A KLL sketch of this size has a normalized rank error of about 0.07%.
KLL_SIZE = 4000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

DAILY_AUDIENCES_TABLE = "daily_audiences"


def approx_viewers_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact viewing count and approximate distinct viewer count per title."""
    approx_viewers = F.hll_sketch_estimate(F.hll_sketch_agg("member_id", HLL_LOG_SIZE))
    viewings = drop_null_rows(
        star.read_viewings(spark, data_dir), "title_id", "member_id"
    )
    return viewings.groupBy("title_id").agg(
        F.count("*").alias("viewings"), approx_viewers.alias("approx_viewers")
    )


def build_daily_audience_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one HyperLogLog sketch of active members per viewing country and day."""
    viewings = star.read_member_viewings(
        spark, data_dir, "location_id", "start_date_id"
    )
    with_country = star.with_valid_start_date(
        join_dimension(
            viewings, star.read_location_countries(spark, data_dir), "location_id"
        )
    )
    return with_country.groupBy("country", "start_date").agg(
        F.hll_sketch_agg("member_id", HLL_LOG_SIZE).alias("audience")
    )


def estimate_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each country's monthly and all-time reach. All-time rows have a null month."""
    with_month = daily_sketches.withColumn("month", F.trunc("start_date", "month"))
    return with_month.groupingSets(
        [["country", "month"], ["country"]], "country", "month"
    ).agg(
        F.count("*").cast("int").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("approx_members"),
    )


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Store daily audience sketches per country, then estimate monthly and all-time reach from the stored sketches."""
    store = Store(spark, store_path)
    store.commit(
        store.replace(
            DAILY_AUDIENCES_TABLE, build_daily_audience_sketches(spark, data_dir)
        )
    )
    return estimate_reach(store.read(DAILY_AUDIENCES_TABLE))


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of positive viewing durations per genre."""
    durations = (
        star.read_viewings(spark, data_dir)
        .filter(star.watch_seconds() > 0)
        .select("title_id", "watch_seconds")
    )
    titles = star.current_titles(spark, data_dir, *star.clean("main_genre"))
    genre_sketches = (
        join_dimension(durations, titles, "title_id")
        .groupBy("main_genre", task_group_key())
        .agg(
            F.count("*").alias("viewings"),
            F.kll_sketch_agg_double("watch_seconds", KLL_SIZE).alias("sketch"),
        )
        .groupBy("main_genre")
        .agg(
            F.sum("viewings").alias("viewings"),
            F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return genre_sketches.withColumns(quantiles).drop("sketch")


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of members who watch both genres, for every pair of genres.

    Viewings are aggregated to one Theta sketch per genre. Each genre is then equi-joined to the genres
    that sort before it, so the join produces each pair exactly once and needs no further filtering.
    """
    viewings = star.read_member_viewings(spark, data_dir, "title_id")
    genre_sketches = (
        join_dimension(viewings, star.read_title_genres(spark, data_dir), "title_id")
        .groupBy("main_genre", task_group_key())
        .agg(F.theta_sketch_agg("member_id", THETA_LOG_SIZE).alias("audience"))
        .groupBy("main_genre")
        .agg(F.theta_union_agg("audience", THETA_LOG_SIZE).alias("audience"))
    )
    indexed_sketches = with_row_number(genre_sketches, ["main_genre"])

    preceding_position = F.explode(F.sequence(F.lit(1), F.col("position") - 1))
    exploded_sketches = indexed_sketches.filter(F.col("position") > 1).select(
        preceding_position, "main_genre", "audience"
    )
    pairs = exploded_sketches.toDF("position", "genre_b", "b").join(
        indexed_sketches.toDF("position", "genre_a", "a"), "position"
    )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select(
        "genre_a", "genre_b", intersection_size.alias("approx_common_members")
    )
