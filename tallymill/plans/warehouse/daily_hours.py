"""Incrementally refreshed summary table of viewings per start date and title.

A second table tracks the viewing versions already applied to the summary. A refresh applies any version missing from
it, so late-arriving rows are included regardless of `loaded_at`, and processed files can be removed from the input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.measures import seconds_to_hours
from tallymill.operators.aggregates import add_up, sum_by
from tallymill.operators.filters import any_of, filter_positive, drop_null_rows
from tallymill.operators.joins import apply_bloom_filter
from tallymill.plans.viewing import star
from tallymill.plans.warehouse.deliveries import (
    IncrementalBatch,
    delivery_month,
    find_incremental_batch,
)
from tallymill.storage.scratch import materialize
from tallymill.storage.store import TableChange, Store

SUMMARY_TABLE = "daily_title_hours"
APPLIED_VERSIONS_TABLE = "applied_versions"

_VERSION_KEY_COLUMNS = ("viewing_id", "loaded_at")
_FACT_COLUMNS = ("title_id", "start_date_id", "watch_seconds", "is_complete")
_GROUP_COLUMNS = ("start_date", "title_id")
_MEASURE_COLUMNS = ("viewings", "completed", "seconds", "absurd_seconds")
# Seconds are stored as decimals so that retracting a version introduces no floating-point error. Outliers
# large enough to overflow the decimal sum are stored separately as doubles.
_SECONDS_TYPE = "decimal(38,10)"
_OUTLIER_SECONDS_THRESHOLD = 1e15


def _is_loaded_before(cutoff: datetime) -> Column:
    return F.col("loaded_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _compute_summary_delta(viewings: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate the latest version of each viewing into a summary delta. A `sign` of -1 produces a retraction."""
    latest_versions = star.get_latest_versions(viewings, *_FACT_COLUMNS)
    signed_seconds = star.watch_seconds() * sign
    is_outlier = F.abs(signed_seconds) >= _OUTLIER_SECONDS_THRESHOLD
    return sum_by(
        star.with_valid_start_date(drop_null_rows(latest_versions, "title_id")),
        _GROUP_COLUMNS,
        viewings=F.lit(sign),
        completed=F.when(star.completed(), sign),
        seconds=F.when(~is_outlier, signed_seconds).cast(_SECONDS_TYPE),
        absurd_seconds=F.when(is_outlier, signed_seconds),
    )


def _find_unapplied_versions(
    store: Store, viewings: DataFrame
) -> IncrementalBatch | None:
    return find_incremental_batch(
        store,
        APPLIED_VERSIONS_TABLE,
        viewings.select(*_VERSION_KEY_COLUMNS, *_FACT_COLUMNS),
        _VERSION_KEY_COLUMNS,
    )


def _overwrite_dates(
    store: Store, totals: DataFrame, dates: set[str] | None, batch: IncrementalBatch
) -> None:
    """Overwrite the given date partitions (all if `dates` is None) with `totals` and record the batch as applied."""
    summary_change = TableChange(
        SUMMARY_TABLE,
        totals,
        store.segments(SUMMARY_TABLE, dates),
        F.col("start_date").cast("string"),
    )
    store.commit(
        summary_change,
        store.append(APPLIED_VERSIONS_TABLE, batch.rows, delivery_month()),
        marks=batch.marks,
    )


def build_summary(store: Store, viewings: DataFrame, cutoff: datetime) -> None:
    """Build the initial summary from rows loaded before `cutoff`. The store must not already contain a summary."""
    initial_batch = _find_unapplied_versions(
        store, viewings.filter(_is_loaded_before(cutoff))
    )
    _overwrite_dates(
        store, _compute_summary_delta(initial_batch.rows), None, initial_batch
    )


def refresh_summary(store: Store, viewings: DataFrame) -> set[str]:
    """Apply new viewing versions to the summary and return the start dates that were rewritten.

    Each affected viewing is recomputed from all of its versions, and its previous contribution is retracted.
    """
    if not (batch := _find_unapplied_versions(store, viewings)):
        return set()
    new_versions = materialize(batch.rows)
    prior_versions = materialize(
        apply_bloom_filter(
            store.read(APPLIED_VERSIONS_TABLE), new_versions.select("viewing_id")
        )
    )
    net_delta = add_up(
        _compute_summary_delta(new_versions.unionByName(prior_versions)).unionByName(
            _compute_summary_delta(prior_versions, -1)
        ),
        _GROUP_COLUMNS,
    )
    nonzero_delta = materialize(
        net_delta.filter(any_of([F.col(measure) != 0 for measure in _MEASURE_COLUMNS]))
    )

    affected_dates = {
        row[0]
        for row in nonzero_delta.select(F.col("start_date").cast("string"))
        .distinct()
        .collect()
    }
    totals = filter_positive(
        add_up(
            store.read(SUMMARY_TABLE, affected_dates).unionByName(nonzero_delta),
            _GROUP_COLUMNS,
        ),
        "viewings",
    )
    _overwrite_dates(store, totals, affected_dates, batch._replace(rows=new_versions))
    return affected_dates


def refresh_daily_title_hours(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    cutoff: str = "2024-12-01",
) -> DataFrame:
    """Incrementally update the stored daily totals per title with new, late-arriving and corrected viewings.

    If the store has no summary, one is first built as of `cutoff`. Only the latest version of each viewing
    is counted, so the result matches a full rebuild regardless of the cutoff.
    """
    store = Store(spark, store_path)
    viewings = star.read_viewings(spark, data_dir)
    if SUMMARY_TABLE not in store:
        build_summary(store, viewings, datetime.fromisoformat(cutoff))
    refresh_summary(store, viewings)
    watch_hours = seconds_to_hours(F.col("seconds") + F.col("absurd_seconds")).alias(
        "watch_hours"
    )
    return store.read(SUMMARY_TABLE).select(
        *_GROUP_COLUMNS, "viewings", "completed", watch_hours
    )
