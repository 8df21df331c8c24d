"""Store copies of the members and viewings tables with cancelled members' personal data erased.

Erasure happens before the write, so even an interrupted run writes no file containing an erased member's id.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import IncompleteErasureError, ReconciliationError
from tallymill.functions.parsing import trim
from tallymill.operators.joins import join_dimension
from tallymill.plans.viewing import star
from tallymill.sources.tables import read_table
from tallymill.storage.files import literal
from tallymill.storage.scratch import materialize, scratch_scope
from tallymill.storage.store import Store

MEMBERS, VIEWINGS = "members", "viewings"
# Key in the store's `marks` metadata for the counts of erased members, deleted rows and anonymized viewings.
ERASURE = "erasure"
PERSONAL_ID_COLUMNS = ("member_id", "device_id", "location_id")
CANCELLED_STATUS = "cancelled"


class _ErasureCounts(NamedTuple):
    """A table's total row count and the number of rows that reference an erased member."""

    rows: int
    affected: int


def _count_erasure_rows(df: DataFrame, erased: DataFrame) -> _ErasureCounts:
    member_counts_df = df.groupBy("member_id").count().join(erased, "member_id", "left")
    totals = member_counts_df.agg(
        F.sum("count"), F.sum(F.when(F.col("erased"), F.col("count")))
    ).first()
    return _ErasureCounts(*(total or 0 for total in totals))


def anonymize(viewings_df: DataFrame, erased: DataFrame) -> DataFrame:
    """Add an `erased` flag to all viewings and null out the personal id columns for erased members."""
    flagged_df = (
        join_dimension(viewings_df, erased, "member_id", "left")
        .select(*viewings_df.columns, "erased")
        .fillna(False, "erased")
    )
    return flagged_df.withColumns(
        {name: F.when(~F.col("erased"), F.col(name)) for name in PERSONAL_ID_COLUMNS}
    )


def _validate_erasure(
    expected_rows: Mapping[str, int],
    erased: DataFrame,
    written: Mapping[str, DataFrame],
) -> None:
    for table, expected_count in expected_rows.items():
        row_count, affected_count = _count_erasure_rows(written[table], erased)
        if affected_count or row_count != expected_count:
            raise ReconciliationError(
                f"{table} has {row_count} rows of {expected_count}, and {affected_count} name an erased member"
            )


def _find_folders_to_delete(store: Store, erased: DataFrame) -> list[str]:
    """Return the folders of obsolete table versions that reference a member who has since cancelled."""
    if not (obsolete_folders := store.obsolete_folders()):
        return []
    reader = store.spark.read.schema("member_id bigint").option(
        "recursiveFileLookup", True
    )
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    member_folders_df = (
        reader.parquet(*map(literal, obsolete_folders))
        .select("member_id", folder)
        .distinct()
    )
    affected_folders_df = (
        member_folders_df.join(erased, "member_id", "left_semi")
        .select("folder")
        .distinct()
    )
    return sorted(unquote(row.folder) for row in affected_folders_df.collect())


def erase_cancelled_members(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Store the members table without cancelled members, and all viewings with those members' personal ids nulled.

    A member is cancelled if the trimmed status of their latest row is exactly `cancelled`. Null and unknown ids are
    never erased. Hour and cost totals are preserved, the input is not modified, and the job is idempotent.

    An earlier run may have stored members who have since cancelled. Jobs never delete stored files, so in that case
    this one publishes the new tables and raises `IncompleteErasureError` until the owner has deleted the old folders.
    """
    store = Store(spark, store_path)
    members_df = read_table(spark, data_dir, MEMBERS)
    viewings_df = read_table(spark, data_dir, VIEWINGS)
    cancelled_df = star.read_current_members(spark, data_dir, "status").filter(
        trim("status") == CANCELLED_STATUS
    )
    # The list of erased ids is itself personal data and must not persist after the job.
    with scratch_scope():
        erased = materialize(
            cancelled_df.select("member_id", F.lit(True).alias("erased"))
        )
        (member_row_count, deleted_count), (viewing_row_count, anonymized_count) = (
            _count_erasure_rows(members_df, erased),
            _count_erasure_rows(viewings_df, erased),
        )
        store.commit(
            store.replace(
                MEMBERS,
                join_dimension(members_df, erased, "member_id", "left_anti").select(
                    *members_df.columns
                ),
            ),
            store.replace(VIEWINGS, anonymize(viewings_df, erased)),
            marks={
                ERASURE: {
                    "erased_members": erased.count(),
                    "deleted_rows": deleted_count,
                    "changed_viewings": anonymized_count,
                }
            },
            check=partial(
                _validate_erasure,
                {
                    MEMBERS: member_row_count - deleted_count,
                    VIEWINGS: viewing_row_count,
                },
                erased,
            ),
        )
        if folders := _find_folders_to_delete(store, erased):
            raise IncompleteErasureError(folders)
    return store.read(VIEWINGS).select(
        "viewing_id",
        "loaded_at",
        *PERSONAL_ID_COLUMNS,
        "title_id",
        "viewing_cost",
        "erased",
    )
