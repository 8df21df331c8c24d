"""Intermediate stages of the export rankings and completion rates, exposed as standalone queries.

They cover all titles, which helps debug why a title is missing from a ranking or what its values would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.costs import UNWATCHED_COST_PER_HOUR
from tallymill.functions.formatting import (
    format_fixed,
    format_hourly_amount,
    quoted_title,
    rate_label,
    short_amount,
)
from tallymill.functions.measures import seconds_to_hours, safe_divide
from tallymill.functions.parsing import cleaned
from tallymill.operators.aggregates import cast_decimals_to_double, sum_by
from tallymill.operators.filters import filter_positive, drop_null_rows
from tallymill.operators.joins import aggregate_and_join
from tallymill.plans.exports import completion, rankings
from tallymill.plans.exports.reports import LONG_HOURS, SHORT_HOURS
from tallymill.sources.layouts import VIEWINGS
from tallymill.sources.records import read_fields


def _sum_seconds_per_title(spark: SparkSession, source: str) -> DataFrame:
    return cast_decimals_to_double(
        sum_by(
            rankings.read_watch_times(spark, source),
            ["title_id"],
            seconds="watch_seconds",
        )
    )


def viewing_fields(spark: SparkSession, source: str) -> DataFrame:
    """List all fields of every viewing record as trimmed strings."""
    return read_fields(spark, source, VIEWINGS)


def timed_viewings(spark: SparkSession, source: str) -> DataFrame:
    """List the viewings that contribute to watch hours: those with a title ID and a non-zero duration."""
    viewings = rankings.read_watch_times(spark, source).filter(
        F.col("watch_seconds") != 0
    )
    return viewings.select(
        "file_name", "title_id", F.col("watch_seconds").cast("double")
    )


def film_records(spark: SparkSession, source: str) -> DataFrame:
    """List every version of every film in the title files."""
    films = rankings.read_film_records(spark, source)
    return films.select("record_no", "title_id", "title_name", "runtime_minutes")


def genre_records(spark: SparkSession, source: str) -> DataFrame:
    """List the title records whose main genre is neither empty nor `NULL`."""
    titles = rankings.read_titles(spark, source, main_genre=cleaned)
    return drop_null_rows(titles, "main_genre").select(
        "record_no", "title_id", "main_genre"
    )


def title_names(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per title, with the name from its latest record."""
    return rankings.read_title_names(spark, source)


def short_title_names(
    spark: SparkSession, source: str, *, width: int = 40
) -> DataFrame:
    """Format each title's name for reports: quoted, and truncated if too long."""
    return title_names(spark, source).select(
        "title_id", quoted_title("title_name", width).alias("short_name")
    )


def hours_per_title(spark: SparkSession, source: str) -> DataFrame:
    """Sum watch hours per title ID, including IDs missing from the catalogue."""
    return _sum_seconds_per_title(spark, source).select(
        "title_id", seconds_to_hours("seconds").alias("watch_hours")
    )


def labelled_hours(spark: SparkSession, source: str) -> DataFrame:
    """Format each title's watch hours in the long and short report formats."""
    return hours_per_title(spark, source).select(
        "title_id",
        format_fixed("watch_hours", 2, LONG_HOURS).alias("long_hours"),
        format_fixed("watch_hours", 1, SHORT_HOURS).alias("short_hours"),
    )


def watched_titles(spark: SparkSession, source: str) -> DataFrame:
    """List the title IDs with a positive total watch time."""
    return filter_positive(_sum_seconds_per_title(spark, source), "seconds")


def named_title_seconds(spark: SparkSession, source: str) -> DataFrame:
    """Sum watch seconds for each catalogue title with a viewing, including non-positive totals."""
    viewings = rankings.read_watch_times(spark, source)
    names = title_names(spark, source)
    totals = aggregate_and_join(viewings, names, "title_id", seconds="watch_seconds")
    return totals.select("title_id", "title_name", F.col("seconds").cast("double"))


def all_titles_by_hours(spark: SparkSession, source: str) -> DataFrame:
    """Rank every watched title by hours, with no limit."""
    return rankings.top_titles_by_hours(spark, source, n=None)


def film_costs(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the production cost of every film."""
    return rankings.read_films(spark, source)


def film_hourly_costs(spark: SparkSession, source: str) -> DataFrame:
    """Compute each film's cost per hour watched. Films without positive hours get the maximum double value."""
    films = film_costs(spark, source).join(
        hours_per_title(spark, source), "title_id", "left"
    )
    cost_per_hour = safe_divide(
        "production_cost", "watch_hours", UNWATCHED_COST_PER_HOUR
    )
    return films.select("title_id", cost_per_hour.alias("cost_per_hour"))


def _compute_film_cost_ratings(spark: SparkSession, source: str) -> DataFrame:
    return rankings.compute_hourly_costs(
        rankings.read_watch_times(spark, source), film_costs(spark, source)
    )


def film_stars(spark: SparkSession, source: str) -> DataFrame:
    """Compute the star rating of every watched film, including those outside the top-N cost ranking."""
    return _compute_film_cost_ratings(spark, source).select(
        "title_id", "cost_per_hour", "roi_stars"
    )


def labelled_film_costs(spark: SparkSession, source: str) -> DataFrame:
    """Format each watched film's cost and cost per hour as abbreviated dollar amounts."""
    return _compute_film_cost_ratings(spark, source).select(
        "title_id",
        short_amount("production_cost").alias("cost"),
        format_hourly_amount("cost_per_hour").alias("hourly_cost"),
    )


def best_and_worst_film(spark: SparkSession, source: str) -> DataFrame:
    """Return the first and last films in the cost ranking, with their cost per hour."""
    summary = rankings.cost_summary(spark, source)
    return summary.select(
        "best_title", "best_cost_per_hour", "worst_title", "worst_cost_per_hour"
    )


def counted_viewings(spark: SparkSession, source: str) -> DataFrame:
    """List the first viewing per title and member, as used for the completion rates."""
    return completion.get_first_attempts(completion.read_attempts(spark, source))


def viewings_with_genre_country(spark: SparkSession, source: str) -> DataFrame:
    """Join viewings to their genre and home country, keeping only those that match both."""
    return completion.ViewingStarSchema.read(spark, source, per_pair=False).joined()


def attempt_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute completion rates per genre and country over all viewings, including repeat viewings."""
    return completion.ViewingStarSchema.read(spark, source, per_pair=False).rates()


def ranked_attempt_rates(spark: SparkSession, source: str) -> DataFrame:
    """Rank the completion rates over all viewings, highest first."""
    return completion.completion_rate_by_genre_country(spark, source, per_pair=False)


def labelled_attempt_rates(spark: SparkSession, source: str) -> DataFrame:
    """Format the completion rates over all viewings as report labels."""
    return attempt_rates(spark, source).select(
        *completion.GROUP_COLUMNS, rate_label("completed", "total").alias("rate")
    )
