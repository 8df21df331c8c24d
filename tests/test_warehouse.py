"""Test that warehouse loads give the same tables when input is split, replayed or interrupted."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallymill.plans.warehouse import (
    daily_hours,
    deliveries,
    history,
    retail_star,
    wide,
)
from tallymill.sources.tables import read_table
from tallymill.storage.files import FileSystem
from tallymill.storage.store import Store
from tests.comparison import assert_meets_specification
from tests.executions import shuffled_rows
from tests.tables import add_parquet_file, read_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "table", [deliveries.TITLES, deliveries.VIEWINGS], ids=lambda table: table.name
)
def test_overlapping_out_of_order_batches_match_full_load(spark, odd_data, table):
    source_df = read_table(spark, odd_data, table.name)
    full_store = Store(spark)
    incremental_store = Store(spark)
    table.apply(full_store, source_df)
    bucket = F.pmod(F.hash(table.key, table.order), F.lit(3))
    for batch_filter in (bucket == 2, bucket >= 1, bucket != 1):
        table.apply(incremental_store, source_df.filter(batch_filter))

    assert set(incremental_store.read(table.name).columns) == {
        *source_df.columns,
        "versions",
    }
    assert (
        incremental_store.read(table.name).count()
        == full_store.read(table.name).count()
    )
    assert (
        incremental_store.read(table.name)
        .exceptAll(full_store.read(table.name))
        .isEmpty()
    )


def test_interrupted_merge_resumes_from_uncommitted_batch(
    spark, odd_data, tmp_path, monkeypatch
):
    original_publish = FileSystem.publish_text

    def fail_on_second_month(fs, path, text):
        if "2024-03" in json.loads(text)["marks"].get("titles", {}):
            raise OSError("stopped")
        original_publish(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "publish_text", fail_on_second_month)
        deliveries.upsert_titles(spark, odd_data, tmp_path)
    assert list(Store(spark, tmp_path).marks["titles"]) == ["2024-02"]
    assert (
        Store(spark, tmp_path).read("titles").filter("month(loaded_at) <> 2").isEmpty()
    )

    for _ in range(2):
        assert_meets_specification(
            deliveries.upsert_titles(spark, odd_data, tmp_path),
            "upsert_titles",
            odd_data,
        )
    store = Store(spark, tmp_path)
    null_id_df = read_table(spark, odd_data, "titles").filter("title_id IS NULL")
    assert (
        store.version == 3
    ), "one commit to receive the rows and one for each of the two months"
    assert (
        collect_sorted_rows(store.read("titles_without_id"))
        == collect_sorted_rows(null_id_df)
        != []
    )


def test_month_with_new_rows_is_reprocessed(spark, tmp_path):
    for day, seconds, expected in (
        (20, 1.0, (1.0, 1)),
        (5, 2.0, (1.0, 2)),
        (25, 3.0, (3.0, 3)),
        (25, 3.0, (3.0, 3)),
    ):
        row = {
            "viewing_id": 1,
            "watch_seconds": seconds,
            "loaded_at": datetime(2024, 1, day),
        }
        data_dir = add_parquet_file(tmp_path, "viewings", [row])
        merged_df = deliveries.merge_viewing_deliveries(
            spark, data_dir, tmp_path / "store"
        )
        assert collect_sorted_rows(merged_df, "watch_seconds", "versions") == [expected]


def test_sparse_updates_do_not_shuffle_stored_viewings(large_spark, tmp_path):
    def merge_batch(ids, month):
        rows = [
            {
                "viewing_id": i,
                "watch_seconds": month,
                "loaded_at": datetime(2024, month, 1),
            }
            for i in ids
        ]
        data_dir = add_parquet_file(tmp_path, "viewings", rows)
        return deliveries.merge_viewing_deliveries(
            large_spark, data_dir, tmp_path / "store"
        )

    merge_batch([-1], 1)
    merge_batch([*range(4000), 7], 2)
    with shuffled_rows(large_spark) as shuffle_row_counts:
        merged_df = merge_batch(range(0, 4000, 400), 3)
    assert sum(map(sum, shuffle_row_counts)) < 400
    expected = [(-1, 1, 1), *((i, 2, 1) if i % 400 else (i, 3, 2) for i in range(4000))]
    assert (
        collect_sorted_rows(merged_df, "viewing_id", "watch_seconds", "versions")
        == expected
    )


def test_member_updates_close_open_scd2_versions(either_spark, odd_data):
    members_df = read_table(either_spark, odd_data, "members")
    store = Store(either_spark)
    for batch_filter in (
        "record_no < 300",
        "record_no >= 300",
        "record_no BETWEEN 200 AND 400",
    ):
        history.merge_member_rows(store, members_df.filter(batch_filter))
    assert_meets_specification(
        store.read(history.HISTORY_TABLE).drop("record_no"), "member_history", odd_data
    )


@pytest.mark.parametrize("cutoff", ["2024-01-01", "2024-03-10T02:30:00"])
def test_incremental_refresh_matches_full_rebuild_for_any_cutoff(
    large_spark, odd_data, tmp_path, cutoff
):
    for _ in range(2):
        refreshed_df = daily_hours.refresh_daily_title_hours(
            large_spark, odd_data, tmp_path, cutoff=cutoff
        )
        assert_meets_specification(refreshed_df, "refresh_daily_title_hours", odd_data)
    assert Store(large_spark, tmp_path).version == 2


def test_refresh_retracts_superseded_rows_and_rewrites_only_affected_dates(
    spark, tmp_path
):
    def make_viewing(viewing_id, day, seconds, load_month):
        row = {
            "viewing_id": viewing_id,
            "title_id": 7,
            "start_date_id": f"2024010{day}",
            "watch_seconds": seconds,
        }
        return row | {"loaded_at": datetime(2024, load_month, 9)}

    redated_rows = [make_viewing(2, 2, 3600, 1), make_viewing(2, 4, 7200, 2)]
    zeroed_rows = [
        make_viewing(3, 3, 1e14, 1),
        make_viewing(3, 3, 0, 2),
        make_viewing(4, 3, 1e300, 1),
        make_viewing(4, 3, 0, 2),
    ]
    data_dir = add_parquet_file(
        tmp_path,
        "viewings",
        [
            make_viewing(1, 1, 3600, 1),
            make_viewing(5, 3, 0.36, 1),
            *redated_rows,
            *zeroed_rows,
        ],
    )
    viewings_df = read_table(spark, data_dir, "viewings")
    store = Store(spark)
    daily_hours.build_summary(store, viewings_df, datetime(2024, 2, 1))
    first_day_segments = store.segments(daily_hours.SUMMARY_TABLE, ["2024-01-01"])

    assert daily_hours.refresh_summary(store, viewings_df) == {
        "2024-01-02",
        "2024-01-03",
        "2024-01-04",
    }
    assert (
        store.segments(daily_hours.SUMMARY_TABLE, ["2024-01-01"])
        == first_day_segments
        != []
    )
    assert collect_sorted_rows(
        daily_hours.refresh_daily_title_hours(spark, data_dir, store.root),
        "start_date",
        "watch_hours",
    ) == [
        (date(2024, 1, 1), 1.0),
        (date(2024, 1, 3), 0.36 / 3600),
        (date(2024, 1, 4), 2.0),
    ]


def test_late_arriving_files_are_processed_regardless_of_load_timestamp(
    either_spark, tmp_path
):
    batches = [
        ((1, 3600, 5), (1, 1.0)),
        ((2, 3600, 5), (2, 2.0)),  # Same load timestamp, in a second file.
        ((3, 3600, 1), (3, 3.0)),  # Load timestamp precedes all rows processed so far.
        ((1, 9999, 2), (3, 3.0)),  # A stale version does not change the result.
        ((3, 7200, 2), (3, 4.0)),
        ((3, 7200, 2), (3, 4.0)),  # Exact duplicate.
    ]
    for (viewing_id, seconds, day), expected in batches:
        row = {
            "viewing_id": viewing_id,
            "title_id": 7,
            "start_date_id": "20241201",
            "watch_seconds": seconds,
        }
        data_dir = add_parquet_file(
            tmp_path, "viewings", [row | {"loaded_at": datetime(2024, 12, day)}]
        )
        refreshed_df = daily_hours.refresh_daily_title_hours(
            either_spark, data_dir, tmp_path / "store", cutoff="2024-12-03"
        )
        assert collect_sorted_rows(refreshed_df, "viewings", "watch_hours") == [
            expected
        ]
    assert_meets_specification(refreshed_df, "refresh_daily_title_hours", data_dir)


def test_wide_table_is_overwritten_and_partitioned_by_month(spark, odd_data, tmp_path):
    wide.wide_viewings(spark, odd_data, tmp_path)
    wide_df = wide.wide_viewings(spark, odd_data, tmp_path)
    assert_meets_specification(wide_df, "wide_viewings", odd_data)
    march_df = wide.read_month(spark, tmp_path, "2024-03")
    assert march_df.count() == wide_df.filter("month(start_date) = 3").count() > 0
    assert all("2024-03" in path for path in march_df.inputFiles())


def test_retail_star_surrogate_keys_are_stable_when_input_changes(
    either_spark, odd_data, tmp_path
):
    rows = read_rows(odd_data, "store_order_rows")
    store_dir = tmp_path / "store"
    deleted_row = {
        "row_id": 0,
        "customer_id": "gone",
        "product_id": "gone",
        "city": "gone",
    }
    initial_data_dir = add_parquet_file(
        tmp_path, "store_order_rows", [*rows[:9], deleted_row]
    )
    initial_df = retail_star.build_retail_star(
        either_spark, initial_data_dir, store_dir
    )
    rebuilt_df = retail_star.build_retail_star(either_spark, odd_data, store_dir)

    surrogate_keys = [dimension.key for dimension in retail_star.DIMENSIONS]
    assert_meets_specification(
        rebuilt_df.drop(*surrogate_keys), "retail_star_rows", odd_data
    )
    for dimension in retail_star.DIMENSIONS:
        key_mappings = set(
            collect_sorted_rows(
                initial_df.union(rebuilt_df), dimension.key, *dimension.identity
            )
        )
        assert (
            len(key_mappings)
            == len({row[0] for row in key_mappings} - {None})
            == len({row[1:] for row in key_mappings})
        )
