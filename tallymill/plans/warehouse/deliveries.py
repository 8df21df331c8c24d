"""Upsert batches of versioned rows into a stored table with one row per key.

Rows are first ingested into a ledger table that holds each version once, partitioned by load month.
New ledger rows are then merged into the target table, one month per commit. Loads are therefore
idempotent: duplicate, out-of-order or overlapping batches produce the same table, including its
`versions` count.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.formatting import format_month
from tallymill.operators.aggregates import last_per_key
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import (
    combine_repeated,
    apply_bloom_filter,
    anti_join_null_safe,
)
from tallymill.plans.viewing import star
from tallymill.sources.tables import read_table
from tallymill.storage.store import TableChange, Segment, Store


def delivery_month() -> Column:
    """Return the calendar month of `loaded_at`, formatted like `2024-03`."""
    return format_month("loaded_at")


def deduplicate_against_ledger(
    store: Store,
    ledger: str,
    df: DataFrame,
    key_columns: Sequence[str],
    months: Collection[str] | None = None,
) -> DataFrame:
    """Deduplicate rows and drop those whose key is already in a ledger partitioned by `delivery_month`.

    Duplicates share their `loaded_at`, so only the ledger partitions for the input's months are read. These are
    pre-filtered with a Bloom filter on the input keys, so that a small batch does not shuffle a whole month.
    """
    deduplicated_df = combine_repeated(
        df, key_columns, lambda duplicates_df: duplicates_df.distinct()
    )
    if ledger not in store:
        return deduplicated_df
    if months is None:
        months = {row[0] for row in df.select(delivery_month()).distinct().collect()}
    segments = store.segments(ledger, months)
    if not segments:
        return deduplicated_df
    existing_keys_df = apply_bloom_filter(
        store.read_segments(ledger, segments).select(*key_columns),
        df.select(*key_columns),
    )
    return anti_join_null_safe(deduplicated_df, existing_keys_df)


class IncrementalBatch(NamedTuple):
    """Rows not yet in the ledger, and the checkpoint metadata (`marks`) to commit with them."""

    rows: DataFrame
    marks: dict[str, Any]


def find_incremental_batch(
    store: Store, ledger: str, df: DataFrame, key_columns: Sequence[str]
) -> IncrementalBatch | None:
    """Return the new rows regardless of `loaded_at`, or None if the ledger is known to be up to date.

    Months whose checksum is unchanged since the last run are skipped, so reprocessing the full
    history costs only one scan of a few columns.
    """
    checksum = F.sum(F.xxhash64(*key_columns).cast("decimal(20,0)")).cast("string")
    checksums = dict(df.groupBy(delivery_month()).agg(checksum).collect())
    stored_checksums = store.marks.get(ledger, {})
    changed_months = [
        month for month in checksums if checksums[month] != stored_checksums.get(month)
    ]
    if not changed_months and ledger in store:
        return None
    new_df = deduplicate_against_ledger(
        store,
        ledger,
        df.filter(delivery_month().isin(changed_months)),
        key_columns,
        changed_months,
    )
    return IncrementalBatch(new_df, {ledger: stored_checksums | checksums})


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores the row with the highest `order` for each key, plus the key's version count."""

    name: str
    key: str
    order: str
    may_lack_key: bool = False

    @property
    def ledger(self) -> str:
        return f"{self.name}_received"

    @property
    def set_aside(self) -> str:
        return f"{self.name}_without_id"

    def apply(self, store: Store, df: DataFrame) -> DataFrame:
        """Upsert the rows by calendar month of `loaded_at`, oldest first, and return the updated table."""
        self.receive(store, df)
        self.merge_received(store)
        return store.read(self.name)

    def receive(self, store: Store, df: DataFrame) -> None:
        """Append new versions to the ledger and, if `may_lack_key` is set, quarantine those with a null key."""
        if batch := find_incremental_batch(
            store, self.ledger, df, [self.key, self.order]
        ):
            changes = [TableChange(self.ledger, batch.rows, partition=delivery_month())]
            if self.may_lack_key:
                changes.append(
                    TableChange(self.set_aside, batch.rows.filter(F.isnull(self.key)))
                )
            store.commit(*changes, marks=batch.marks)

    def merge_received(self, store: Store) -> None:
        """Upsert pending ledger segments into the table, checkpointing the number merged for each month."""
        for month in sorted(
            {segment.partition for segment in store.segments(self.ledger)}
        ):
            segments = store.segments(self.ledger, [month])
            merged_counts = store.marks.get(self.name, {})
            if pending_segments := segments[merged_counts.get(month, 0) :]:
                store.commit(
                    self._merge(store, pending_segments),
                    marks={self.name: merged_counts | {month: len(segments)}},
                )
        if self.name not in store:
            store.commit(self._merge(store, []))

    def _merge(self, store: Store, segments: Sequence[Segment]) -> TableChange:
        versions_df = drop_null_rows(
            store.read_segments(self.ledger, segments), self.key
        ).withColumn("versions", F.lit(1))
        keep_latest = partial(
            last_per_key, keys=[self.key], order=self.order, summed=["versions"]
        )
        return store.merge(
            self.name,
            versions_df,
            [self.key],
            partial(combine_repeated, keys=[self.key], combine=keep_latest),
        )


TITLES = VersionedTable("titles", key="title_id", order="record_no", may_lack_key=True)
VIEWINGS = VersionedTable("viewings", key="viewing_id", order="loaded_at")


def upsert_titles(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Upsert monthly title batches into a stored dimension table, keeping the latest version of each id."""
    titles_df = TITLES.apply(
        Store(spark, store_path), read_table(spark, data_dir, "titles")
    )
    return titles_df.select(
        "title_id",
        "record_no",
        *star.clean("title_name", "content_type", "main_genre"),
        "runtime_minutes",
        "added_date",
        "versions",
    )


def merge_viewing_deliveries(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Upsert monthly batches into one stored row per viewing, handling duplicates, late data and corrections."""
    viewings_df = VIEWINGS.apply(
        Store(spark, store_path), star.read_viewings(spark, data_dir)
    )
    return viewings_df.select(
        "viewing_id",
        "member_id",
        "title_id",
        "start_date_id",
        star.watch_seconds().alias("watch_seconds"),
        "is_complete",
        "viewing_cost",
        "loaded_at",
        "versions",
    )
