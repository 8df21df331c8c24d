"""Audience metrics: activity, retention, completion and member profiles. All distinct counts are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.measures import percentage, sum_as_hours
from tallymill.functions.parsing import cleaned
from tallymill.operators.aggregates import sum_by, add_completion_rate
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import join_dimension
from tallymill.operators.ordering import with_lag_lead
from tallymill.operators.timeline import compute_longest_streaks, count_rolling_distinct
from tallymill.plans.viewing import star
from tallymill.sources.tables import read_table


def _get_viewing_days(viewings: DataFrame) -> DataFrame:
    """Return the distinct days on which each member has a viewing."""
    return (
        star.with_valid_start_date(drop_null_rows(viewings, "member_id"))
        .select("member_id", F.col("start_date").alias("day"))
        .distinct()
    )


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active members per day and over trailing 7-day and 28-day windows."""
    viewing_days = _get_viewing_days(star.read_viewings(spark, data_dir))
    return count_rolling_distinct(
        viewing_days,
        key="member_id",
        day="day",
        spans={f"active_{n}d": n for n in (1, 7, 28)},
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each monthly signup cohort that is active in its signup month and each later month."""
    cohort_month = F.trunc("signup_date", "month").alias("cohort_month")
    members = drop_null_rows(
        star.read_current_members(spark, data_dir, cohort_month), "cohort_month"
    )
    viewings = star.with_valid_start_date(star.read_viewings(spark, data_dir))
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = (
        viewings.select("member_id", F.trunc("start_date", "month").alias("month"))
        .distinct()
        .join(members, "member_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_members"))
    )
    cohort_sizes = members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_members",
        percentage("active_members", "cohort_size").alias("retention_pct"),
    )


def first_viewing_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewings to one row per title and member, with the first attempt, attempt count and completion flags.

    The first attempt is the earliest delivered version of the lowest `viewing_id`.
    """
    group_keys = ["title_id", "member_id"]
    viewings = drop_null_rows(
        star.read_viewings(spark, data_dir), *group_keys
    ).withColumn("done", star.completed())
    attempts = viewings.groupBy(*group_keys, "viewing_id").agg(
        F.min_by("done", "loaded_at").alias("at_first"), F.bool_or("done").alias("ever")
    )
    return attempts.groupBy(*group_keys).agg(
        F.min("viewing_id").alias("first_viewing_id"),
        F.min_by("at_first", "viewing_id").alias("first_completed"),
        F.bool_or("ever").alias("ever_completed"),
        F.count("*").alias("attempts"),
    )


def completion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completion rate for every combination of genre, home country and plan, with subtotals.

    A null dimension marks a subtotal. Each member has one country and one plan, so viewer counts are additive
    across both. Only genre needs a per-member rollup, which avoids a distinct count over eight grouping sets.
    """
    viewings = star.read_viewings(spark, data_dir).select(
        "title_id", "member_id", star.completed().alias("done")
    )
    members = drop_null_rows(
        star.read_current_members(spark, data_dir, *star.clean("country", "plan")),
        "country",
        "plan",
    )
    per_member = (
        join_dimension(
            drop_null_rows(viewings, "member_id"),
            star.read_title_genres(spark, data_dir),
            "title_id",
        )
        .groupingSets(
            [["member_id", "main_genre"], ["member_id"]], "member_id", "main_genre"
        )
        .agg(F.count_if("done").alias("completed"), F.count("*").alias("total"))
    )
    dimensions = ["main_genre", "country", "plan"]
    base_totals = sum_by(
        per_member.join(members, "member_id"),
        dimensions,
        completed="completed",
        total="total",
        viewers=F.lit(1),
    )
    grouping_sets = [
        ["main_genre", *member_dims]
        for member_dims in ([], ["country"], ["plan"], ["country", "plan"])
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("completed", "total", "viewers")]
    return add_completion_rate(
        base_totals.groupingSets(grouping_sets, *dimensions).agg(*sum_exprs)
    )


def member_viewing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, completion rate, favourite genre and longest streak per member, including inactive members."""
    viewings = drop_null_rows(star.read_viewings(spark, data_dir), "member_id")
    facts = viewings.select(
        "member_id",
        "title_id",
        "watch_seconds",
        star.completed().cast("int").alias("done"),
    )
    with_genre = join_dimension(
        facts, star.read_title_genres(spark, data_dir), "title_id", "left"
    )

    measures = {"viewings": F.lit(1), "done": "done", "seconds": star.watch_seconds()}
    per_title = sum_by(with_genre, ["member_id", "main_genre", "title_id"], **measures)
    per_genre = per_title.groupBy("member_id", "main_genre").agg(
        *(F.sum(name).alias(name) for name in measures),
        F.count("title_id").alias("titles"),
    )
    genre_sort_key = F.when(
        F.isnotnull("main_genre"), F.struct(-F.col("viewings"), "main_genre")
    )
    per_member = per_genre.groupBy("member_id").agg(
        F.sum("viewings").alias("viewings"),
        F.sum("titles").alias("titles"),
        sum_as_hours("seconds").alias("watch_hours"),
        percentage(F.sum("done"), F.sum("viewings")).alias("completion_pct"),
        F.min(genre_sort_key)["main_genre"].alias("favourite_genre"),
    )
    streaks = compute_longest_streaks(
        _get_viewing_days(viewings), key="member_id", day="day"
    )
    members = star.read_current_members(spark, data_dir)
    profiles = members.join(per_member, "member_id", "left").join(
        streaks, "member_id", "left"
    )
    return profiles.fillna(
        0, ["viewings", "titles", "watch_hours", "longest_streak"]
    ).select(
        "member_id",
        "viewings",
        "titles",
        "watch_hours",
        "completion_pct",
        "last_date",
        "longest_streak",
        "favourite_genre",
    )


def viewing_abroad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewings outside the member's home country by home country and viewing country."""
    locations = read_table(spark, data_dir, "locations")
    location_countries = locations.select(
        "location_id", cleaned("country").alias("viewing_country")
    )
    viewings = star.read_member_viewings(
        spark, data_dir, "location_id", "watch_seconds"
    )
    member_country_totals = sum_by(
        join_dimension(viewings, location_countries, "location_id"),
        ["member_id", "viewing_country"],
        viewings=F.lit(1),
        seconds=star.watch_seconds(),
    )
    return (
        member_country_totals.join(
            star.read_current_members(
                spark, data_dir, cleaned("country").alias("home_country")
            ),
            "member_id",
        )
        .filter(F.col("home_country") != F.col("viewing_country"))
        .groupBy("home_country", "viewing_country")
        .agg(
            F.count("*").alias("members"),
            F.sum("viewings").alias("viewings"),
            sum_as_hours("seconds").alias("watch_hours"),
        )
    )


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between each pair of plans per delivery month.

    Rows with a null plan are skipped so that missing data is not counted as a change.
    """
    member_history = read_table(spark, data_dir, "members").select(
        "member_id", "record_no", "loaded_at", *star.clean("plan")
    )
    with_previous = with_lag_lead(
        drop_null_rows(member_history, "member_id", "plan"),
        "member_id",
        ["record_no"],
        F.col("plan"),
    )
    transitions = with_previous.filter(F.col("previous") != F.col("plan")).select(
        F.trunc("loaded_at", "month").alias("month"),
        F.col("previous").alias("from_plan"),
        F.col("plan").alias("to_plan"),
    )
    return transitions.groupBy(*transitions.columns).agg(F.count("*").alias("changes"))
