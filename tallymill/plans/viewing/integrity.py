"""Data quality checks for the star schema: referential integrity, delivery quality and invalid member records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.measures import sum_as_hours
from tallymill.functions.parsing import cleaned, is_any_of
from tallymill.operators.aggregates import union_with_tag
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import anti_join_null_safe
from tallymill.operators.ordering import with_lag_lead
from tallymill.plans.viewing import star
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import materialize

DIMENSION_KEYS = {
    "titles": "title_id",
    "members": "member_id",
    "locations": "location_id",
}

MAX_AGE = 120
MAX_TENURE_MONTHS = 50 * 12
AGE_BANDS = (
    ("18-24", (18, 24)),
    ("25-34", (25, 34)),
    ("35-49", (35, 49)),
    ("50+", (50, MAX_AGE)),
)


def unmatched_viewing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List viewing foreign keys that are missing from their dimension, with the hours an inner join would drop.

    Null keys never match and are reported as one row per dimension. Viewings are scanned once for all dimensions.
    """
    key_structs = [
        F.struct(F.lit(name), F.col(key).alias("id"))
        for name, key in DIMENSION_KEYS.items()
    ]
    referenced_keys = (
        star.read_viewings(spark, data_dir)
        .select(
            F.inline(F.array(*key_structs)).alias("dimension", "missing_id"),
            "watch_seconds",
            "loaded_at",
        )
        .groupBy("dimension", "missing_id")
        .agg(
            F.count("*").alias("viewings"),
            star.watch_hours(),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )
    keys_by_dimension = {
        name: drop_null_rows(read_table(spark, data_dir, name), key).select(
            F.col(key).alias("missing_id")
        )
        for name, key in DIMENSION_KEYS.items()
    }
    return anti_join_null_safe(
        referenced_keys, union_with_tag(keys_by_dimension, "dimension").distinct()
    )


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, corrections, late arrivals and missing start times in the viewings per delivery month.

    A *correction* is any version of a viewing after the first, and `hours_corrected` is the net change
    from the previous versions. A version is *late* if it was loaded more than 48 hours after its start.
    """
    columns = "viewing_id", "loaded_at", "start_date_id", "start_hour_id"
    seconds = F.zeroifnull(star.watch_seconds()).alias("seconds")
    versions = materialize(
        star.read_viewings(spark, data_dir).groupBy(*columns, seconds).count()
    )
    with_previous = with_lag_lead(
        versions, "viewing_id", ["loaded_at"], F.col("seconds")
    )
    start_time = F.when(
        star.has_valid_hour(),
        star.timestamp_at_hour(star.start_date(), "start_hour_id"),
    )
    return (
        with_previous.withColumn("start", start_time)
        .groupBy(F.trunc("loaded_at", "month").alias("month"))
        .agg(
            F.sum("count").alias("rows_delivered"),
            F.sum(F.col("count") - 1).alias("copies"),
            F.count("previous").alias("corrections"),
            sum_as_hours(F.col("seconds") - F.col("previous")).alias("hours_corrected"),
            F.count_if(star.is_late("start")).alias("late_versions"),
            F.count_if(F.isnull("start")).alias("versions_without_start"),
        )
    )


def member_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member and issue for missing, out-of-range or inconsistent values in current records."""
    age = F.col("age")
    is_age_in_band = F.coalesce(
        *(
            F.when(is_any_of("age_band", band), age.between(*bounds))
            for band, bounds in AGE_BANDS
        )
    )
    issue_conditions = {
        "no country": F.isnull(cleaned("country")),
        "no plan": F.isnull(cleaned("plan")),
        "impossible age": ~age.between(0, MAX_AGE),
        "age outside its band": ~is_age_in_band,
        "impossible tenure": ~F.col("tenure_months").between(0, MAX_TENURE_MONTHS),
        "signup after delivery": F.col("signup_date") > F.col("loaded_at").cast("date"),
    }
    detected_issues = F.array_compact(
        F.array(
            *(F.when(condition, issue) for issue, condition in issue_conditions.items())
        )
    )
    members = star.read_current_members(
        spark, data_dir, detected_issues.alias("issues")
    )
    return members.select("member_id", F.explode("issues").alias("issue"))
