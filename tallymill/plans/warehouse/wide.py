"""Build a denormalized reporting table of viewings and all three dimensions, partitioned by start month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.formatting import format_month
from tallymill.functions.parsing import cleaned
from tallymill.operators.joins import Dimension, join_star
from tallymill.plans.viewing import star
from tallymill.sources.tables import read_table
from tallymill.storage.store import Store

WIDE_TABLE = "wide_viewings"
UNDATED_PARTITION = "undated"


def denormalize_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join viewings to members and titles. Locations are left joined, so an unmatched one gives a null country."""
    viewings_df = star.read_viewings(spark, data_dir).drop(
        "device_id", "start_hour_id", "loaded_at"
    )
    titles_df = star.current_titles(
        spark, data_dir, *star.clean("title_name", "main_genre")
    )
    members_df = star.read_current_members(
        spark, data_dir, cleaned("country").alias("home_country"), *star.clean("plan")
    )
    locations_df = read_table(spark, data_dir, "locations")
    dimensions = [
        Dimension(members_df, "member_id"),
        Dimension(titles_df, "title_id"),
        Dimension(
            locations_df.select(
                "location_id", cleaned("country").alias("viewing_country")
            ),
            "location_id",
            "left",
        ),
    ]
    return join_star(viewings_df, dimensions).select(
        "viewing_id",
        "title_id",
        "member_id",
        star.start_date().alias("start_date"),
        "title_name",
        "main_genre",
        "home_country",
        "plan",
        "viewing_country",
        star.watch_seconds().alias("watch_seconds"),
        star.completed().alias("completed"),
        "viewing_cost",
    )


def wide_viewings(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Store the viewings joined with all dimensions as one wide table, overwriting any existing one."""
    store = Store(spark, store_path)
    month = F.coalesce(format_month("start_date"), F.lit(UNDATED_PARTITION))
    store.commit(
        store.replace(
            WIDE_TABLE, denormalize_viewings(spark, data_dir), partition=month
        )
    )
    return store.read(WIDE_TABLE)


def read_month(spark: SparkSession, store_path: str, month: str) -> DataFrame:
    """Read the stored viewings that started in a month such as `2024-03`, scanning only that partition."""
    return Store(spark, store_path).read(WIDE_TABLE, [month])
