"""Streaming jobs over viewings: deduplication, title ranking, hourly cost and sessionization."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.measures import seconds_to_hours
from tallymill.operators.aggregates import add_up, cast_decimals_to_double, sum_by
from tallymill.operators.filters import with_pushdown_barrier, drop_null_rows
from tallymill.operators.joins import apply_bloom_filter
from tallymill.operators.timeline import merge_spans
from tallymill.plans.exports.rankings import RANKING_SIZE, rank_by_hours
from tallymill.plans.viewing import star
from tallymill.plans.warehouse.deliveries import (
    delivery_month,
    deduplicate_against_ledger,
)
from tallymill.storage.scratch import materialize
from tallymill.storage.store import TableChange, Store
from tallymill.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

VIEWING_LOG_TABLE = "viewing_log"
TOP_TITLES_TABLE = "top_titles"
HOURLY_COST_TABLE = "hourly_cost"
EXCLUDED_VIEWINGS_TABLE = "set_aside"
SESSIONS_TABLE = "sessions"

MAX_SESSION_GAP = timedelta(hours=2)


def stream_dedup_viewings(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming viewings to a stored table, dropping duplicates but keeping corrections.

    The target table doubles as the deduplication state, and each micro-batch reads only the delivery-month
    partitions it touches. Streaming `dropDuplicates` would store every key a second time, indefinitely,
    and send all duplicates of a row to a single task.
    """
    job = StreamJob(spark, store_path, pace)

    def build_changes(viewings: DataFrame) -> list[TableChange]:
        new_viewings = deduplicate_against_ledger(
            job.store, VIEWING_LOG_TABLE, viewings, ["viewing_id", "loaded_at"]
        )
        return [
            job.store.append(
                VIEWING_LOG_TABLE, new_viewings, partition=delivery_month()
            )
        ]

    job.run(job.read_table(data_dir, "viewings"), build_changes)
    return job.store.read(VIEWING_LOG_TABLE).select(
        "viewing_id",
        "loaded_at",
        "member_id",
        "title_id",
        "is_complete",
        "viewing_cost",
    )


def stream_top_titles(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    n: int = RANKING_SIZE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a stored ranking of the `n` most watched titles as viewings arrive.

    The streaming state holds a running total for every title, so a title that drops out can re-enter the ranking.
    """
    job = StreamJob(spark, store_path, pace)
    titles = materialize(star.current_titles(spark, data_dir, "title_name"))

    def build_changes(totals: DataFrame) -> list[TableChange]:
        return [
            job.store.replace(
                TOP_TITLES_TABLE, rank_by_hours(totals.join(titles, "title_id"), n)
            )
        ]

    viewings = job.read_table(data_dir, "viewings")
    job.run(
        sum_by(viewings, ["title_id"], seconds=star.watch_seconds()),
        build_changes,
        "complete",
    )
    return job.store.read(TOP_TITLES_TABLE)


def stream_hourly_viewing_cost(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain stored viewing counts and total cost per clock hour, quarantining late rows.

    A row is late if it was loaded more than 48 hours after its start. Late rows only contribute to `late_viewings`.
    Late rows and rows without a valid start time are written to the `set_aside` table with a reason.
    """
    job = StreamJob(spark, store_path, pace)
    keys = ["start_date", "start_hour_id"]
    has_valid_start = F.isnotnull("start_date") & star.has_valid_hour()
    is_late = star.is_late(star.timestamp_at_hour(*keys))

    def build_changes(viewings: DataFrame) -> list[TableChange]:
        batch_totals = sum_by(
            viewings.filter(has_valid_start),
            keys,
            viewings=F.when(~is_late, 1),
            total_cost=F.when(~is_late, F.col("viewing_cost")),
            late_viewings=F.when(is_late, 1),
        )
        reason = F.when(has_valid_start, F.when(is_late, "late")).otherwise(
            "no valid start"
        )
        return [
            job.store.merge(
                HOURLY_COST_TABLE, batch_totals, keys, partial(add_up, keys=keys)
            ),
            job.store.append(
                EXCLUDED_VIEWINGS_TABLE,
                drop_null_rows(viewings.withColumn("reason", reason), "reason").drop(
                    "start_date"
                ),
            ),
        ]

    job.run(
        with_pushdown_barrier(
            job.read_table(data_dir, "viewings"), start_date=star.start_date()
        ),
        build_changes,
    )
    return cast_decimals_to_double(job.store.read(HOURLY_COST_TABLE))


def _merge_sessions(store: Store, hourly_totals: DataFrame) -> TableChange:
    """Merge a micro-batch's hourly totals into the sessions table, which is partitioned by session start date.

    Only stored sessions of members in the batch are shuffled, and only the partitions that a changed session spans
    are rewritten: any session merged into it must have started on one of those dates.
    """
    sessionize = partial(
        merge_spans,
        key="member_id",
        first="first_start",
        last="last_start",
        max_gap=MAX_SESSION_GAP,
    )
    first_day = F.col("first_start").cast("date")
    last_day = F.col("last_start").cast("date")
    if SESSIONS_TABLE not in store:
        return TableChange(
            SESSIONS_TABLE,
            sessionize(hourly_totals),
            partition=first_day.cast("string"),
        )

    hourly_totals = materialize(hourly_totals)
    member_ids = hourly_totals.select("member_id")
    is_recent = (
        F.col("last_start")
        >= hourly_totals.agg(F.min("first_start") - F.lit(MAX_SESSION_GAP)).scalar()
    )
    candidates = apply_bloom_filter(
        store.read(SESSIONS_TABLE).filter(is_recent), member_ids
    )
    merged = materialize(
        sessionize(
            candidates.withColumn("new", F.lit(0)).unionByName(
                hourly_totals.withColumn("new", F.lit(1))
            )
        )
    )
    affected_days = merged.filter(F.col("new") > 0).select(
        F.explode(F.sequence(first_day, last_day).cast("array<string>"))
    )
    partitions = {row[0] for row in affected_days.distinct().collect()}

    existing = store.read(SESSIONS_TABLE, partitions)
    unchanged = apply_bloom_filter(
        existing.filter(is_recent), member_ids, "left_anti"
    ).unionByName(existing.filter(~is_recent))
    updated = merged.drop("new").filter(first_day.cast("string").isin(partitions))
    return TableChange(
        SESSIONS_TABLE,
        updated,
        store.segments(SESSIONS_TABLE, partitions),
        first_day.cast("string"),
        carried=unchanged,
    )


def stream_member_sessions(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Group each member's incoming viewings into stored sessions, with at most 2 hours between consecutive starts.

    Each micro-batch is merged with the stored sessions, so a late viewing can bridge two existing sessions.
    Spark's session windows require a watermark and cannot retract a session once it has been emitted.
    """
    job = StreamJob(spark, store_path, pace)

    def build_changes(viewings: DataFrame) -> list[TableChange]:
        group_keys = [
            "member_id",
            F.col("start").alias("first_start"),
            F.col("start").alias("last_start"),
        ]
        return [
            _merge_sessions(
                job.store,
                sum_by(
                    viewings,
                    group_keys,
                    viewings=F.lit(1),
                    seconds=star.watch_seconds(),
                ),
            )
        ]

    viewings = star.with_valid_start_time(
        drop_null_rows(job.read_table(data_dir, "viewings"), "member_id")
    )
    job.run(viewings.select("member_id", "start", "watch_seconds"), build_changes)
    return (
        job.store.read(SESSIONS_TABLE)
        .withColumn("watch_hours", seconds_to_hours("seconds"))
        .drop("seconds")
    )
