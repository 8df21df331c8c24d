"""Rank titles by hours watched and films by cost per hour watched.

Every viewing with a parseable duration is included, even if it is duplicated, incomplete or negative. Only
the total per title must be positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.costs import (
    STANDARD_COSTS,
    CostModel,
    production_cost,
    star_label,
    star_rating,
)
from tallymill.functions.measures import (
    seconds_to_hours,
    safe_divide,
    sum_or_zero,
    sum_as_hours,
)
from tallymill.functions.parsing import integer, is_any_of, number, small_integer, trim
from tallymill.operators.aggregates import get_latest_records
from tallymill.operators.filters import filter_positive, drop_null_rows
from tallymill.operators.joins import aggregate_and_join
from tallymill.operators.ranking import top_n
from tallymill.sinks.text import write_tsv
from tallymill.sources.layouts import TITLES, VIEWINGS
from tallymill.sources.records import Parser, read_records

RANKING_SIZE = 100


def read_watch_times(spark: SparkSession, source: str) -> DataFrame:
    """Read the viewing records with a non-null `title_id` and `watch_seconds`, parsed as an exact decimal."""
    records = read_records(
        spark, source, VIEWINGS, title_id=integer, watch_seconds=number
    )
    return drop_null_rows(records, "title_id", "watch_seconds")


def read_titles(spark: SparkSession, source: str, **parsers: Parser) -> DataFrame:
    """Read all title records with a non-null `title_id`, including `record_no` and the columns in `parsers`."""
    records = read_records(
        spark, source, TITLES, numbered=True, title_id=integer, **parsers
    )
    return drop_null_rows(records, "title_id")


def read_title_names(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest `title_name` for each title."""
    return get_latest_records(
        read_titles(spark, source, title_name=trim), "title_id", "title_name"
    )


def read_film_records(spark: SparkSession, source: str) -> DataFrame:
    """Read the title records whose content type is `film` (case-insensitive)."""
    titles = read_titles(
        spark, source, title_name=trim, content_type=trim, runtime_minutes=small_integer
    )
    return titles.filter(is_any_of("content_type", "film"))


def read_films(
    spark: SparkSession, source: str, costs: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Return the `title_name` and `production_cost` for each title's latest film record."""
    cost = production_cost("title_id", "runtime_minutes", costs).alias(
        "production_cost"
    )
    return get_latest_records(
        read_film_records(spark, source), "title_id", "title_name", cost
    )


def rank_by_hours(totals: DataFrame, n: int | None = RANKING_SIZE) -> DataFrame:
    """Rank rows of `title_id`, `title_name` and total `seconds` by watch time, breaking ties by lowest ID."""
    ranked = top_n(
        filter_positive(totals, "seconds"), [F.desc("seconds"), "title_id"], n
    )
    return ranked.select(
        "rank",
        "title_id",
        "title_name",
        seconds_to_hours("seconds").alias("watch_hours"),
    )


def compute_hourly_costs(viewings: DataFrame, films: DataFrame) -> DataFrame:
    """Compute the cost per hour watched and star rating for each film with positive hours and cost."""
    totals = aggregate_and_join(viewings, films, "title_id", seconds="watch_seconds")
    return (
        filter_positive(totals, "seconds", "production_cost")
        .select(
            "title_id",
            "title_name",
            "seconds",
            seconds_to_hours("seconds").alias("watch_hours"),
            "production_cost",
        )
        .withColumn("cost_per_hour", safe_divide("production_cost", "watch_hours"))
        .withColumn("roi_stars", star_label(star_rating("cost_per_hour")))
    )


def build_cost_ranking(
    spark: SparkSession, source: str, n: int | None, costs: CostModel
) -> DataFrame:
    """Rank films by lowest cost per hour, breaking ties by lowest ID. The exact `seconds` column is retained."""
    films = compute_hourly_costs(
        read_watch_times(spark, source), read_films(spark, source, costs)
    )
    return top_n(films, ["cost_per_hour", "title_id"], n)


def summarize_costs(ranking: DataFrame) -> DataFrame:
    """Aggregate a cost ranking into one row of totals and best and worst films. The mean is unweighted."""
    return ranking.agg(
        F.count("*").alias("films"),
        F.avg("cost_per_hour").alias("avg_cost_per_hour"),
        sum_or_zero("production_cost").alias("total_cost"),
        sum_as_hours("seconds").alias("total_hours"),
        F.min_by("title_name", "rank").alias("best_title"),
        F.min("cost_per_hour").alias("best_cost_per_hour"),
        F.max_by("title_name", "rank").alias("worst_title"),
        F.max("cost_per_hour").alias("worst_cost_per_hour"),
    )


def top_titles_by_hours(
    spark: SparkSession, source: str, *, n: int | None = RANKING_SIZE
) -> DataFrame:
    """Rank the most watched titles of any content type by hours."""
    viewings = read_watch_times(spark, source)
    titles = read_title_names(spark, source)
    return rank_by_hours(
        aggregate_and_join(viewings, titles, "title_id", seconds="watch_seconds"), n
    )


def cost_per_viewing_hour(
    spark: SparkSession,
    source: str,
    *,
    n: int | None = RANKING_SIZE,
    costs: CostModel = STANDARD_COSTS,
) -> DataFrame:
    """Rank films by estimated production cost per hour watched, cheapest first, with a star rating."""
    return build_cost_ranking(spark, source, n, costs).drop("seconds")


def cost_summary(
    spark: SparkSession,
    source: str,
    *,
    n: int | None = RANKING_SIZE,
    costs: CostModel = STANDARD_COSTS,
) -> DataFrame:
    """Summarize the film cost ranking in one row: count, mean, totals, best and worst film."""
    return summarize_costs(build_cost_ranking(spark, source, n, costs))


def write_top_titles_by_hours(
    spark: SparkSession, source: str, target: str, *, n: int = RANKING_SIZE
) -> None:
    """Write the most watched titles as TSV in rank order."""
    write_tsv(top_titles_by_hours(spark, source, n=n).orderBy("rank"), target)


def write_cost_per_viewing_hour(
    spark: SparkSession, source: str, target: str, *, n: int = RANKING_SIZE
) -> None:
    """Write the films with the lowest cost per hour watched as TSV in rank order."""
    write_tsv(cost_per_viewing_hour(spark, source, n=n).orderBy("rank"), target)
