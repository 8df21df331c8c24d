"""Graph analyses of titles and members: audience overlap, title transitions and shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.cooccurrence import count_co_occurrences
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.graph import connected_components, page_rank
from tallymill.operators.joins import join_dimension
from tallymill.operators.ordering import with_lag_lead
from tallymill.operators.ranking import top_n_per_group
from tallymill.plans.viewing import star
from tallymill.storage.scratch import materialize


def co_viewed_titles(
    spark: SparkSession, data_dir: str, *, n: int = 5, min_common: int = 3
) -> DataFrame:
    """Return the `n` most similar titles for each title, ranked by audience overlap.

    `similarity` is the Jaccard index of the two audiences, computed over all members.
    """
    viewings = star.read_viewings(spark, data_dir)
    pairs = count_co_occurrences(
        viewings, basket="member_id", item="title_id", min_count=min_common, best=n
    )
    directed_pairs = [
        F.struct(F.col(source).alias("title_id"), F.col(target).alias("other_title_id"))
        for source, target in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("together")
    neighbours = pairs.select(
        F.inline(F.array(*directed_pairs)),
        F.col("together").alias("common_members"),
        (F.col("together") / union_size).alias("similarity"),
    )
    return top_n_per_group(
        neighbours, ["title_id"], [F.desc("similarity"), "other_title_id"], n
    )


def count_title_transitions(viewings: DataFrame) -> DataFrame:
    """Count how often (`weight`) a member's viewing of title `source` is followed by a different title, `target`."""
    latest_versions = star.get_latest_versions(
        viewings, "member_id", "title_id", "start_date_id", "start_hour_id"
    )
    valid_viewings = star.with_valid_start_time(
        drop_null_rows(latest_versions, "member_id", "title_id")
    )
    viewing_history = materialize(
        valid_viewings.select("member_id", "start", "viewing_id", "title_id")
    )
    with_previous = with_lag_lead(
        viewing_history, "member_id", ["start", "viewing_id"], F.col("title_id")
    )
    transitions = with_previous.select(
        F.col("previous").alias("source"), F.col("title_id").alias("target")
    )
    return (
        transitions.filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def title_flow_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score titles by running PageRank on the weighted graph of title-to-title transitions."""
    edges = count_title_transitions(star.read_viewings(spark, data_dir))
    return page_rank(edges, iterations=iterations, damping=damping).withColumnRenamed(
        "node", "title_id"
    )


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify households as the connected components of members linked by shared devices.

    `group_id` is the lowest `member_id` in the group. Each device's users are linked only to its *owner*,
    the user with the lowest `member_id`, so a device with k users adds k - 1 edges instead of k^2.
    """
    viewings = drop_null_rows(
        star.read_viewings(spark, data_dir), "member_id", "device_id"
    )
    member_devices = materialize(viewings.select("member_id", "device_id").distinct())
    device_owners = member_devices.groupBy("device_id").agg(
        F.min("member_id").alias("owner")
    )
    edges = materialize(
        join_dimension(member_devices, device_owners, "device_id").select(
            "member_id", "owner"
        )
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "member_id"
    )

    owned_device_counts = edges.groupBy("member_id").agg(
        F.count_if(F.col("member_id") == F.col("owner")).alias("devices")
    )
    members = materialize(
        owned_device_counts.join(components, "member_id", "left").withColumn(
            "component", F.coalesce("component", "member_id")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("member_id").alias("group_id"),
        F.count("*").alias("group_members"),
        F.sum("devices").alias("group_devices"),
    )
    return join_dimension(members.drop("devices"), groups, "component").drop(
        "component"
    )
