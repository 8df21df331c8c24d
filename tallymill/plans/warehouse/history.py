"""Maintain a type 2 slowly changing dimension (SCD2) of each member's country, plan and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.filters import drop_null_rows
from tallymill.operators.ordering import with_lag_lead
from tallymill.plans.viewing import star
from tallymill.sources.tables import read_table
from tallymill.storage.scratch import materialize
from tallymill.storage.store import TableChange, Store

HISTORY_TABLE = "member_history"
TRACKED_COLUMNS = ("country", "plan", "status")


def build_scd2_versions(snapshots_df: DataFrame) -> DataFrame:
    """Keep rows whose tracked columns differ from the member's previous row, adding `version` and `valid_to`."""
    tracked_values = F.struct(*TRACKED_COLUMNS)
    lagged_df = with_lag_lead(snapshots_df, "member_id", ["record_no"], tracked_values)
    changes_df = materialize(
        lagged_df.filter(~tracked_values.eqNullSafe(F.col("previous"))).select(
            *snapshots_df.columns
        )
    )
    return with_lag_lead(
        changes_df, "member_id", ["record_no"], F.col("valid_from")
    ).select(
        "member_id",
        F.col("number").cast("int").alias("version"),
        *TRACKED_COLUMNS,
        "valid_from",
        F.col("next").alias("valid_to"),
        "record_no",
    )


def merge_member_rows(store: Store, members_df: DataFrame) -> None:
    """Merge newer member rows into the stored history, closing the versions they supersede.

    Each version retains the source row that opened it, so the affected members' versions are rebuilt from
    those rows and the new ones. An already merged row matches its predecessor and is dropped as unchanged.
    """
    snapshots_df = drop_null_rows(members_df, "member_id").select(
        "member_id",
        "record_no",
        *star.clean(*TRACKED_COLUMNS),
        F.col("loaded_at").alias("valid_from"),
    )
    if HISTORY_TABLE in store:
        existing = store.find(HISTORY_TABLE, snapshots_df.select("member_id"))
        store.commit(
            existing.replace_with(
                build_scd2_versions(
                    existing.rows.select(*snapshots_df.columns).unionByName(
                        snapshots_df
                    )
                )
            )
        )
    else:
        store.commit(TableChange(HISTORY_TABLE, build_scd2_versions(snapshots_df)))


def member_history(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Build and store an SCD2 history from member snapshots. A member's current version has a null `valid_to`."""
    store = Store(spark, store_path)
    merge_member_rows(store, read_table(spark, data_dir, "members"))
    return store.read(HISTORY_TABLE).drop("record_no")
