"""Recommend unseen titles from each member's genre preferences and each title's recency-weighted popularity.

A title's score is the probability that the member picks its genre times the title's share of that genre's
popularity (`appeal`). The probability is estimated from the member's history, smoothed towards the global prior.

Within a genre, titles therefore rank the same for every member. The model stores these ranked lists as
*shelves*, one per genre and one for the whole catalogue. A member's top unseen titles are near the top
of a few shelves, so the exact top n can be found without a cross join of members and titles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.models import METRICS
from tallymill.operators.aggregates import union_with_tag
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import join_dimension, measured
from tallymill.operators.ordering import with_row_number
from tallymill.operators.ranking import top_n_per_group
from tallymill.plans.viewing import star
from tallymill.settings import SHUFFLE_PARTITIONS
from tallymill.storage.scratch import materialize
from tallymill.storage.store import Store

SHELVES = "shelves"
TASTES = "tastes"
SEEN = "seen"
RECOMMENDATIONS = "recommendations"

# Half-life of a viewer's contribution to a title's popularity, counted from when they last watched it.
HALF_LIFE_DAYS = 90
# A member's genre preferences are smoothed with this many pseudo-titles from the global distribution.
PRIOR_TITLES = 8.0

# Cleaned genres are never empty or padded, so these shelf names cannot collide with one.
_CATALOGUE_SHELF = ""
_MOST_VIEWED_SHELF = " most viewed"
_SLOTS_PER_BLOCK = 1024


def _load_viewing_history(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    """Load one row per member and title: genre, days from the last training viewing to the cutoff, and holdout flag."""
    viewings_df = star.read_member_viewings(
        spark, data_dir, "title_id", "start_date_id"
    )
    valid_df = star.with_valid_start_date(
        join_dimension(
            viewings_df,
            star.current_titles(spark, data_dir, *star.clean("main_genre")),
            "title_id",
        )
    )
    is_training = F.col("start_date") < cutoff
    return valid_df.groupBy("member_id", "title_id", "main_genre").agg(
        F.min(F.when(is_training, F.datediff(F.lit(cutoff), "start_date"))).alias(
            "days_ago"
        ),
        F.bool_or(~is_training).alias("held_out"),
    )


def _explode_by_shelf(df: DataFrame, *extra_shelves: str) -> DataFrame:
    """Explode each row into one for its genre's shelf, if it has a genre, and one for each of `extra_shelves`."""
    shelf_names = F.array_compact(F.array("main_genre", *map(F.lit, extra_shelves)))
    return df.withColumn("shelf", F.explode(shelf_names))


def _rank_shelf_titles(seen_df: DataFrame) -> DataFrame:
    """Rank titles on every shelf. `slot` is a global row number, ordered by shelf and then descending popularity."""
    titles_df = seen_df.groupBy("title_id", "main_genre").agg(
        F.sum(F.pow(0.5, F.col("days_ago") / HALF_LIFE_DAYS)).alias("appeal"),
        F.count("*").alias("viewers"),
    )
    # Round to single precision so that summation order cannot break ties between equally popular titles.
    rounded_popularity = F.col("appeal").cast("float").cast("double")
    popularity = F.when(
        F.col("shelf") == _MOST_VIEWED_SHELF, F.col("viewers")
    ).otherwise(rounded_popularity)
    entries_df = _explode_by_shelf(
        titles_df, _CATALOGUE_SHELF, _MOST_VIEWED_SHELF
    ).select("shelf", "title_id", popularity.alias("appeal"))
    return with_row_number(entries_df, ["shelf", F.desc("appeal"), "title_id"], "slot")


def _count_seen_by_shelf(seen_df: DataFrame) -> DataFrame:
    """Count the `titles` each member has seen on each shelf."""
    return (
        _explode_by_shelf(seen_df, _CATALOGUE_SHELF)
        .groupBy("member_id", "shelf")
        .agg(F.count("*").alias("titles"))
    )


def _candidate_slot_ranges(
    preferences_df: DataFrame, shelves_df: DataFrame, weight: Column, n: int
) -> DataFrame:
    """Return the candidate range (`first` to `slot`) and the scoring `weight` for each member and shelf.

    A range n longer than the number of seen titles contains at least n unseen ones, if the shelf is that long. The
    score at its end is thus a lower bound for the member's top n; `attained` is the member's highest such bound.
    """
    shelf_stats_df = shelves_df.groupBy("shelf").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.sum("appeal").alias("shelf_appeal"),
    )
    end_slot = F.col("first") + F.col("titles") + (n - 1)
    ranges_df = join_dimension(
        preferences_df, measured(shelf_stats_df), "shelf"
    ).withColumns({"slot": end_slot, "weight": weight})
    score_lower_bound = F.when(
        F.col("slot") <= F.col("last"), F.col("weight") * F.col("appeal")
    ).otherwise(0)
    return join_dimension(
        ranges_df, shelves_df.select("slot", "appeal"), "slot", "left"
    ).select(
        "member_id",
        "first",
        F.least("slot", "last").alias("slot"),
        "weight",
        F.max(score_lower_bound)
        .over(Window.partitionBy("member_id"))
        .alias("attained"),
    )


def explode_slot_ranges(ranges_df: DataFrame) -> DataFrame:
    """Explode each range into one row per `slot`. Ranges are repartitioned in blocks so long ones don't cause skew."""
    blocks_df = ranges_df.withColumn(
        "first", F.explode(F.sequence("first", "slot", F.lit(_SLOTS_PER_BLOCK)))
    )
    repartitioned_df = blocks_df.repartition(
        SHUFFLE_PARTITIONS.of(ranges_df.sparkSession), "member_id", "first"
    )
    block_end = F.least("slot", F.col("first") + (_SLOTS_PER_BLOCK - 1))
    return repartitioned_df.withColumn(
        "slot", F.explode(F.sequence("first", block_end))
    )


def _rank_unseen_titles(
    preferences_df: DataFrame,
    shelves_df: DataFrame,
    seen_df: DataFrame,
    weight: Column,
    n: int,
) -> DataFrame:
    """Return each member's top n unseen titles, scored by popularity times the member's weight for the shelf."""
    slots_df = explode_slot_ranges(
        _candidate_slot_ranges(preferences_df, shelves_df, weight, n)
    )
    candidates_df = (
        join_dimension(slots_df, shelves_df.drop("shelf"), "slot")
        .withColumn("score", F.col("weight") * F.col("appeal"))
        .filter(F.col("score") >= F.col("attained"))
        .select("member_id", "title_id", "score")
    )
    # Seen titles get an infinite sentinel score, which survives the max aggregation and is then filtered out.
    combined_df = candidates_df.unionByName(
        seen_df.select("member_id", "title_id", F.lit(float("inf")).alias("score"))
    )
    max_scores_df = combined_df.groupBy("member_id", "title_id").agg(
        F.max("score").alias("score")
    )
    return top_n_per_group(
        max_scores_df.filter(F.col("score") < float("inf")),
        ["member_id"],
        [F.desc("score"), "title_id"],
        n,
    )


def score_titles(spark: SparkSession, model: str, *, n: int = 10) -> DataFrame:
    """Recommend unseen titles to every member using the model stored at `model`, without retraining."""
    store = Store(spark, model)
    shelves_df = store.read(SHELVES)
    total_popularity = (
        shelves_df.filter(F.col("shelf") == _CATALOGUE_SHELF)
        .agg(F.sum("appeal"))
        .first()[0]
        or 1.0
    )
    genre_weight = F.when(F.col("shelf") == _CATALOGUE_SHELF, 0).otherwise(
        F.zeroifnull(F.try_divide("titles", "shelf_appeal"))
    )
    return _rank_unseen_titles(
        store.read(TASTES),
        shelves_df,
        store.read(SEEN),
        genre_weight + PRIOR_TITLES / total_popularity,
        n,
    )


def _popularity_baseline(store: Store, n: int) -> DataFrame:
    """Return a non-personalized baseline: each member's unseen titles with the most distinct viewers."""
    preferences_df = (
        store.read(TASTES)
        .filter(F.col("shelf") == _CATALOGUE_SHELF)
        .withColumn("shelf", F.lit(_MOST_VIEWED_SHELF))
    )
    return _rank_unseen_titles(
        preferences_df, store.read(SHELVES), store.read(SEEN), F.lit(1.0), n
    )


def recommend_titles(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    n: int = 10,
    cutoff: str = "2024-11-01",
) -> DataFrame:
    """Train on viewings before the cutoff, and recommend unseen titles to every member in the training data.

    Later viewings are held out, and used only to count hits for the model and the popularity baseline.
    """
    store = Store(spark, store_path)
    history_df = materialize(
        _load_viewing_history(spark, data_dir, date.fromisoformat(cutoff))
    )
    seen_df = drop_null_rows(history_df, "days_ago")
    store.commit(
        store.replace(SHELVES, _rank_shelf_titles(seen_df)),
        store.replace(TASTES, _count_seen_by_shelf(seen_df)),
        store.replace(SEEN, seen_df.select("member_id", "title_id")),
    )
    store.commit(store.replace(RECOMMENDATIONS, score_titles(spark, store.root, n=n)))

    recommendations_by_metric = {
        "model_hits": store.read(RECOMMENDATIONS),
        "baseline_hits": _popularity_baseline(store, n),
    }
    hits_df = union_with_tag(recommendations_by_metric, "list").join(
        history_df.filter("held_out"), ["member_id", "title_id"], "left_semi"
    )
    store.commit(
        marks={
            METRICS: dict.fromkeys(recommendations_by_metric, 0)
            | dict(hits_df.groupBy("list").count().collect())
        }
    )
    return store.read(RECOMMENDATIONS)
