"""Readers and column expressions for the raw star schema, shared by the viewing jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.measures import finite, sum_as_hours
from tallymill.functions.parsing import cleaned, compact_date, flag
from tallymill.operators.aggregates import get_latest_records, last_per_key
from tallymill.operators.filters import drop_null_rows, with_required_columns
from tallymill.sources.tables import read_table

MAX_DELAY = timedelta(hours=48)


def read_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered viewing rows, including duplicates and corrections."""
    return read_table(spark, data_dir, "viewings")


def read_member_viewings(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read `member_id` and the given columns of viewings with a non-null `member_id`, including unknown members."""
    return drop_null_rows(read_viewings(spark, data_dir), "member_id").select(
        "member_id", *columns
    )


def current_titles(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read the latest record for each `title_id`, with the given columns."""
    return get_latest_records(
        read_table(spark, data_dir, "titles"), "title_id", *columns
    )


def read_current_members(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read the latest record for each `member_id`, with the given columns."""
    return get_latest_records(
        read_table(spark, data_dir, "members"), "member_id", *columns
    )


def read_title_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each title's current `main_genre`, dropping titles without one."""
    return drop_null_rows(
        current_titles(spark, data_dir, *clean("main_genre")), "main_genre"
    )


def read_location_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each location's `country`, dropping locations without one."""
    return drop_null_rows(read_table(spark, data_dir, "locations"), "country").select(
        "location_id", "country"
    )


def clean(*column_names: str) -> list[Column]:
    """Trim the given string columns and convert empty strings and `NULL` to null, preserving column names."""
    return [cleaned(name).alias(name) for name in column_names]


def watch_seconds() -> Column:
    """Return the viewing duration, or null if it is not finite. Negative durations are preserved."""
    return finite("watch_seconds")


def watch_hours() -> Column:
    """Return an aggregate expression for total watch hours, which is 0 if no viewing has a duration."""
    return sum_as_hours(watch_seconds()).alias("watch_hours")


def completed() -> Column:
    """Return whether the viewing was watched to the end."""
    return flag("is_complete")


def start_date() -> Column:
    """Return the viewing's UTC start date, or null if `start_date_id` is not a valid date."""
    return compact_date("start_date_id")


def has_valid_hour() -> Column:
    """Return whether the viewing's start hour is between 0 and 23."""
    return F.col("start_hour_id").between(0, 23)


def timestamp_at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return `day` plus `hour` hours as a `timestamp_ntz`, independent of the session time zone."""
    return F.timestamp_add("HOUR", hour, as_column(day).cast("timestamp_ntz"))


def is_late(start_time: ColumnOrName) -> Column:
    """Return whether the viewing was loaded more than `MAX_DELAY` after its start time."""
    return F.col("loaded_at") > as_column(start_time) + F.lit(MAX_DELAY)


def with_valid_start_date(viewings: DataFrame) -> DataFrame:
    """Add a `start_date` column, dropping viewings without a valid date."""
    return with_required_columns(viewings, start_date=start_date())


def with_valid_start_time(viewings: DataFrame) -> DataFrame:
    """Add `start_date` and a `start` timestamp, dropping viewings without a valid date and hour."""
    return with_valid_start_date(viewings.filter(has_valid_hour())).withColumn(
        "start", timestamp_at_hour("start_date", "start_hour_id")
    )


def get_latest_versions(viewings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate by `viewing_id`, keeping `loaded_at` and the given columns of the latest version."""
    return last_per_key(
        viewings.select("viewing_id", "loaded_at", *columns),
        ["viewing_id"],
        "loaded_at",
    )
