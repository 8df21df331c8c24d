"""Title and genre performance: rankings, launch metrics and watch time concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.measures import seconds_to_hours, percentage, sum_as_hours
from tallymill.functions.parsing import cleaned
from tallymill.operators.aggregates import sum_by
from tallymill.operators.filters import filter_positive, drop_null_rows
from tallymill.operators.joins import aggregate_and_join, join_dimension
from tallymill.operators.ordering import with_running_total
from tallymill.operators.ranking import top_n_per_group
from tallymill.plans.viewing.star import (
    current_titles,
    with_valid_start_date,
    read_location_countries,
    read_viewings,
    watch_seconds,
)
from tallymill.storage.scratch import materialize


def _watch_time_sort_order() -> list[Column]:
    return [F.desc("seconds"), F.asc("title_id")]


def _read_watched_titles(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the catalogue titles whose total watch time (`seconds`) is positive."""
    viewings = read_viewings(spark, data_dir)
    titles = current_titles(spark, data_dir, *columns)
    return filter_positive(
        aggregate_and_join(viewings, titles, "title_id", seconds=watch_seconds()),
        "seconds",
    )


def top_titles_per_country(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the top `n` titles by watch time for each viewing country.

    `share_pct` is relative to all of the country's titles with positive watch time, not just the top `n`.
    """
    viewings = read_viewings(spark, data_dir).select(
        "location_id", "title_id", "watch_seconds"
    )
    with_country = join_dimension(
        viewings, read_location_countries(spark, data_dir), "location_id"
    )
    totals = filter_positive(
        sum_by(with_country, ["country", "title_id"], seconds=watch_seconds()),
        "seconds",
    )
    totals = materialize(
        totals.join(current_titles(spark, data_dir, "title_name"), "title_id")
    )
    top_titles = top_n_per_group(totals, ["country"], _watch_time_sort_order(), n)
    return top_titles.join(
        sum_by(totals, ["country"], country_seconds="seconds"), "country"
    ).select(
        "country",
        "rank",
        "title_id",
        "title_name",
        seconds_to_hours("seconds").alias("watch_hours"),
        percentage("seconds", "country_seconds").alias("share_pct"),
    )


def weekly_title_chart(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return each week's top `n` titles by watch time, with the previous week's rank and weeks in the chart."""
    week_start = F.date_sub("start_date", F.weekday("start_date")).alias("week_start")
    totals = sum_by(
        with_valid_start_date(read_viewings(spark, data_dir)),
        [week_start, "title_id"],
        seconds=watch_seconds(),
    )
    matched_totals = filter_positive(totals, "seconds").join(
        current_titles(spark, data_dir), "title_id"
    )
    chart = top_n_per_group(matched_totals, ["week_start"], _watch_time_sort_order(), n)

    title_window = Window.partitionBy("title_id").orderBy("week_start")
    charted_previous_week = (
        F.datediff("week_start", F.lag("week_start").over(title_window)) == 7
    )
    return chart.select(
        "week_start",
        "rank",
        "title_id",
        seconds_to_hours("seconds").alias("watch_hours"),
        F.when(charted_previous_week, F.lag("rank").over(title_window)).alias(
            "previous_rank"
        ),
        F.row_number().over(title_window).alias("weeks_in_chart"),
    )


def hours_by_any_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each title's watch hours to its main and secondary genres, both in full and split evenly."""
    raw_genres = F.array_append(
        F.split(F.coalesce("secondary_genres", F.lit("")), ","), F.col("main_genre")
    )
    genres = F.array_distinct(F.array_compact(F.transform(raw_genres, cleaned)))
    titles = _read_watched_titles(
        spark, data_dir, "main_genre", "secondary_genres"
    ).withColumn("genres", genres)
    title_genres = titles.select(
        F.explode("genres").alias("genre"), "seconds", F.size("genres").alias("shares")
    )
    return title_genres.groupBy("genre").agg(
        F.count("*").alias("titles"),
        sum_as_hours("seconds").alias("full_hours"),
        sum_as_hours(F.col("seconds") / F.col("shares")).alias("shared_hours"),
    )


def title_launch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's watch hours in its first 7 and 28 days in the catalogue, and its 28-day viewers.

    `early_viewings` counts viewings that predate the title's `added_date`, which indicates an incorrect date.
    """
    viewings = read_viewings(spark, data_dir).select(
        "title_id", "member_id", "start_date_id", "watch_seconds"
    )
    launch_dates = drop_null_rows(
        current_titles(spark, data_dir, "added_date"), "added_date"
    )
    days_since_launch = F.datediff("start_date", "added_date")
    launch_metrics = (
        with_valid_start_date(join_dimension(viewings, launch_dates, "title_id"))
        .filter(days_since_launch < 28)
        .groupBy("title_id", "added_date")
        .agg(
            sum_as_hours(
                F.when(days_since_launch.between(0, 6), watch_seconds())
            ).alias("hours_7d"),
            sum_as_hours(F.when(days_since_launch >= 0, watch_seconds())).alias(
                "hours_28d"
            ),
            F.count_distinct(F.when(days_since_launch >= 0, F.col("member_id"))).alias(
                "viewers_28d"
            ),
            F.count_if(days_since_launch < 0).alias("early_viewings"),
            F.max(days_since_launch).alias("last_age"),
        )
    )
    return launch_metrics.filter(F.col("last_age") >= 0).drop("last_age")


def catalogue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all watched titles by watch time, with their cumulative share of total hours (Pareto analysis)."""
    running_totals = with_running_total(
        _read_watched_titles(spark, data_dir), _watch_time_sort_order(), "seconds"
    )
    return running_totals.select(
        F.col("position").alias("rank"),
        "title_id",
        seconds_to_hours("seconds").alias("watch_hours"),
        percentage("running_total", "grand_total").alias("cumulative_pct"),
    )
