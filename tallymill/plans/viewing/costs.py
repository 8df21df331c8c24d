"""Film production costs and viewing serving costs relative to watch hours."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName
from tallymill.functions.costs import (
    STANDARD_COSTS,
    UNWATCHED_COST_PER_HOUR,
    CostModel,
    production_cost,
    star_rating,
)
from tallymill.functions.measures import (
    seconds_to_hours,
    safe_divide,
    sum_as_double,
    sum_as_hours,
)
from tallymill.functions.parsing import is_any_of, offset_minutes
from tallymill.operators.aggregates import last_per_key, sum_by
from tallymill.operators.filters import filter_positive, with_required_columns
from tallymill.operators.ordering import with_row_number
from tallymill.operators.timeline import join_as_of
from tallymill.plans.viewing import star
from tallymill.sources.tables import read_table


def _read_films(
    spark: SparkSession, data_dir: str, costs: CostModel, *columns: ColumnOrName
) -> DataFrame:
    """Return films with a positive `production_cost` and their total `seconds` watched (0 if unwatched)."""
    cost = production_cost("title_id", "runtime_minutes", costs).alias(
        "production_cost"
    )
    titles = star.current_titles(
        spark,
        data_dir,
        cost,
        is_any_of("content_type", "film").alias("is_film"),
        *columns,
    )
    totals = sum_by(
        star.read_viewings(spark, data_dir), ["title_id"], seconds=star.watch_seconds()
    )
    return (
        filter_positive(titles.filter("is_film"), "production_cost")
        .join(totals, "title_id", "left")
        .fillna(0, "seconds")
    )


def film_cost_ratings(
    spark: SparkSession, data_dir: str, *, costs: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Rate and rank every film by production cost per hour watched. Unwatched films rank last."""
    rated_films = (
        _read_films(spark, data_dir, costs)
        .select(
            "title_id",
            seconds_to_hours("seconds").alias("watch_hours"),
            "production_cost",
        )
        .withColumn(
            "cost_per_hour",
            safe_divide("production_cost", "watch_hours", UNWATCHED_COST_PER_HOUR),
        )
        .withColumn("stars", star_rating("cost_per_hour"))
    )
    return with_row_number(rated_films, ["cost_per_hour", "title_id"], "rank")


def original_vs_licensed_cost(
    spark: SparkSession, data_dir: str, *, costs: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Compare the estimated cost per hour watched of original and licensed films, per genre."""
    origin = (
        F.when(is_any_of("is_original", "1"), "original")
        .when(is_any_of("is_original", "0"), "licensed")
        .otherwise("unknown")
    )
    films = _read_films(
        spark, data_dir, costs, *star.clean("main_genre"), origin.alias("origin")
    )
    totals = films.groupBy("main_genre", "origin").agg(
        F.count("*").alias("films"),
        F.sum("production_cost").alias("total_cost"),
        sum_as_hours("seconds").alias("watch_hours"),
    )
    return totals.withColumn("cost_per_hour", safe_divide("total_cost", "watch_hours"))


def _preaggregate_load(viewings: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate viewing load and serving cost to reduce the row count before a join."""
    return sum_by(
        viewings,
        keys,
        viewings=F.lit(1),
        seconds=star.watch_seconds(),
        cost="viewing_cost",
    )


def _aggregate_load(partial_totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return partial_totals.groupBy(*keys).agg(
        F.sum("viewings").alias("viewings"),
        sum_as_hours("seconds").alias("watch_hours"),
        sum_as_double("cost").alias("total_cost"),
    )


def viewing_cost_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing load and serving cost by region and local hour of day."""
    viewings = star.read_viewings(spark, data_dir).filter(star.has_valid_hour())
    locations = with_required_columns(
        read_table(spark, data_dir, "locations"), offset=offset_minutes("utc_offset")
    )
    minute_of_day = F.pmod(
        F.col("start_hour_id") * 60 + F.col("offset"), F.lit(24 * 60)
    )
    with_location = _preaggregate_load(viewings, "location_id", "start_hour_id").join(
        locations, "location_id"
    )
    return _aggregate_load(
        with_location,
        "region",
        F.floor(minute_of_day / 60).cast("int").alias("local_hour"),
    )


def hours_by_plan_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly watch hours and serving cost to the member's plan as of the viewing's start time.

    Viewings that predate the member's first record, or whose member is unknown, are grouped under a null plan.
    """
    # Viewings start on the hour, so round `loaded_at` up to the hour to get a member record's effective time.
    just_before_load = F.col("loaded_at") - F.lit(timedelta(microseconds=1))
    effective_from = star.timestamp_at_hour(
        just_before_load.cast("date"), F.hour(just_before_load) + 1
    ).alias("start")
    members = read_table(spark, data_dir, "members").select(
        "member_id", effective_from, "record_no", *star.clean("plan")
    )
    plan_history = last_per_key(members, ["member_id", "start"], "record_no")

    hourly_totals = _preaggregate_load(
        star.with_valid_start_time(star.read_viewings(spark, data_dir)),
        "member_id",
        "start",
    )
    with_plans = join_as_of(
        hourly_totals, plan_history, key="member_id", time="start", order="record_no"
    )
    return _aggregate_load(with_plans, F.trunc("start", "month").alias("month"), "plan")
