"""Streaming completion rates that handle out-of-order viewings for each (title, member) pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import (
    add_up,
    first_per_key,
    sum_by,
    add_completion_rate,
)
from tallymill.operators.filters import filter_positive, drop_null_rows
from tallymill.operators.joins import Dimension, join_star, apply_bloom_filter
from tallymill.plans.viewing import star
from tallymill.storage.scratch import materialize
from tallymill.storage.store import TableChange, Store
from tallymill.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

FIRST_VIEWINGS_TABLE = "first_viewings"
RATES_TABLE = "completion_rates"

_KEY_COLUMNS = ["title_id", "member_id"]
_GROUP_COLUMNS = ["main_genre", "country"]
_ORDER_COLUMNS = ["viewing_id", "loaded_at"]


def _compute_signed_counts(viewings_df: DataFrame, sign: int = 1) -> DataFrame:
    return sum_by(
        viewings_df,
        _GROUP_COLUMNS,
        completed=F.when(F.col("done"), sign),
        total=F.lit(sign),
    )


def _compute_batch_changes(store: Store, batch_df: DataFrame) -> list[TableChange]:
    """Return changes that append a batch's new or earlier first viewings and apply the count deltas to the rates.

    Stored viewings are never updated: the current first viewing for a key is the earliest one stored. They are
    Bloom-filtered on the batch's keys before any shuffle.
    """
    if RATES_TABLE not in store:
        return [
            TableChange(FIRST_VIEWINGS_TABLE, batch_df),
            TableChange(
                RATES_TABLE, add_completion_rate(_compute_signed_counts(batch_df))
            ),
        ]
    existing_df = first_per_key(
        apply_bloom_filter(
            store.read(FIRST_VIEWINGS_TABLE), batch_df.select(*_KEY_COLUMNS)
        ),
        _KEY_COLUMNS,
        _ORDER_COLUMNS,
    )
    previous_first_df = existing_df.select(
        *_KEY_COLUMNS,
        F.struct(*_ORDER_COLUMNS).alias("held_by"),
        F.struct(*_GROUP_COLUMNS, "done").alias("held"),
    )
    is_new_or_earlier = F.isnull("held_by") | (
        F.struct(*_ORDER_COLUMNS) < F.col("held_by")
    )
    new_first_df = materialize(
        batch_df.join(previous_first_df, _KEY_COLUMNS, "left").filter(is_new_or_earlier)
    )

    delta_df = _compute_signed_counts(new_first_df).unionByName(
        _compute_signed_counts(
            drop_null_rows(new_first_df, "held").select("held.*"), -1
        )
    )
    counts_df = store.read(RATES_TABLE).drop("completion_pct").unionByName(delta_df)
    rates_df = add_completion_rate(
        filter_positive(add_up(counts_df, _GROUP_COLUMNS), "total")
    )
    return [
        store.append(FIRST_VIEWINGS_TABLE, new_first_df.select(*batch_df.columns)),
        store.replace(RATES_TABLE, rates_df),
    ]


def stream_completion_rate(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain completion rates by genre and member country, counting only each member's first viewing of a title."""
    job = StreamJob(spark, store_path, pace)
    countries_df = drop_null_rows(
        star.read_current_members(spark, data_dir, *star.clean("country")), "country"
    )
    dimensions = [
        Dimension(materialize(star.read_title_genres(spark, data_dir)), "title_id"),
        Dimension(materialize(countries_df), "member_id"),
    ]

    def compute_changes(batch_df: DataFrame) -> list[TableChange]:
        first_viewings_df = materialize(
            first_per_key(
                drop_null_rows(batch_df, *_KEY_COLUMNS), _KEY_COLUMNS, _ORDER_COLUMNS
            )
        )
        filtered_dimensions = [
            dim._replace(
                rows=apply_bloom_filter(dim.rows, first_viewings_df.select(dim.key))
            )
            for dim in dimensions
        ]
        return _compute_batch_changes(
            job.store, materialize(join_star(first_viewings_df, filtered_dimensions))
        )

    viewings_df = job.read_table(data_dir, "viewings")
    job.run(
        viewings_df.select(
            *_KEY_COLUMNS, "viewing_id", "loaded_at", star.completed().alias("done")
        ),
        compute_changes,
    )
    return job.store.read(RATES_TABLE)
