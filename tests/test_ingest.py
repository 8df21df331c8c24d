"""Tests for idempotent file loads, line count reconciliation, routing and repair."""

from __future__ import annotations

import csv
import os
from datetime import date
from decimal import Decimal

import pytest

from tallymill.errors import ReconciliationError
from tallymill.plans.ingest import audit, loads, mixed, repair, routing
from tallymill.specs import load_specification
from tallymill.storage.store import Store
from tests import tables
from tests.comparison import connect_duckdb, run_sql
from tests.tables import (
    collect_sorted_rows,
    make_sale_line,
    write_text_files,
    make_title_line,
    make_viewing_line,
    read_output_lines,
)


def test_rerun_loads_only_new_text_files(spark, tmp_path):
    source = write_text_files(
        tmp_path / "in", {"b.csv": ["Row ID", make_sale_line(row_id=1), "cut"]}
    )
    store = tmp_path / "store"
    loads.load_retail_files(spark, source, store)
    write_text_files(tmp_path / "in", {"a.csv": [make_sale_line(row_id=2)]})
    for _ in range(2):
        assert collect_sorted_rows(
            loads.load_retail_files(spark, source, store), "record_no", "row_id"
        ) == [(2, 1), (4, 2)]
    assert collect_sorted_rows(Store(spark, store).read("quarantine")) == [
        ("b.csv", 3, "wrong number of fields", "cut")
    ]
    assert Store(spark, store).version == 2


def test_rerun_loads_only_new_files_from_parquet_lines_table(either_spark, tmp_path):
    lines = tables.make_line_rows(
        {"a.csv": [make_sale_line()] * 20, "b.csv": [make_sale_line()]}
    )
    for batch, expected_count in ((lines[:20], 20), (lines[20:], 21), ([], 21)):
        source = tables.add_parquet_file(tmp_path / "in", "retail_csv_lines", batch)
        assert (
            loads.load_retail_files(either_spark, source, tmp_path / "store").count()
            == expected_count
        )


def test_file_split_across_batches_is_fully_loaded_or_rejected(either_spark, tmp_path):
    lines = tables.make_line_rows({"a.csv": [make_sale_line()] * 12})
    store = tmp_path / "store"
    for batch, expected_count in ((lines[2:7], 5), (lines[7:], 10), ([], 10)):
        source = tables.add_parquet_file(tmp_path / "in", "retail_csv_lines", batch)
        assert (
            loads.load_retail_files(either_spark, source, store).count()
            == expected_count
        )
    with pytest.raises(ReconciliationError, match="a.csv has changed"):
        loads.load_retail_files(
            either_spark,
            tables.add_parquet_file(tmp_path / "in", "retail_csv_lines", lines[:2]),
            store,
        )


def test_load_accepts_backdated_text_file_but_rejects_appended_file(
    either_spark, tmp_path
):
    source = write_text_files(tmp_path / "in", {"a.csv": [make_sale_line(row_id=1)]})
    store = tmp_path / "store"
    loads.load_retail_files(either_spark, source, store)
    write_text_files(
        tmp_path / "in", {"restored.csv": [make_sale_line(row_id=2)], "empty.csv": []}
    )
    os.utime(f"{source}/restored.csv", (10**9, 10**9))
    assert collect_sorted_rows(
        loads.load_retail_files(either_spark, source, store), "record_no", "row_id"
    ) == [(1, 1), (2, 2)]
    with pytest.raises(ReconciliationError, match="a.csv has changed"):
        loads.load_retail_files(
            either_spark,
            write_text_files(tmp_path / "in", {"a.csv": [make_sale_line()] * 2}),
            store,
        )


def test_load_failing_reconciliation_is_not_committed_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    source = write_text_files(tmp_path / "in", {"a.csv": [make_sale_line(), "cut"]})
    store = tmp_path / "store"
    original_rejects = loads.rejects
    with monkeypatch.context() as patch, pytest.raises(
        ReconciliationError, match="2 data lines"
    ):
        patch.setattr(loads, "rejects", lambda *args: original_rejects(*args).limit(0))
        loads.load_retail_files(spark, source, store)
    assert Store(spark, store).version == 0
    assert loads.load_retail_files(spark, source, store).count() == 1


def test_orders_and_customers_require_integer_keys(spark, tmp_path):
    files = {
        "customers.tbl": [
            tables.make_customer_line(c_acctbal="-1.005", c_phone=""),
            tables.make_customer_line(c_custkey="x"),
        ],
        "orders.tbl": [
            tables.make_order_line(o_orderkey=""),
            tables.make_order_line(o_custkey="1.0"),
            tables.make_order_line(),
        ],
    }
    assert (
        loads.load_order_files(
            spark, write_text_files(tmp_path / "in", files), tmp_path / "store"
        ).count()
        == 1
    )
    store = Store(spark, tmp_path / "store")
    assert collect_sorted_rows(store.read("customers"), "c_acctbal", "c_phone") == [
        (Decimal("-1.01"), None)
    ]
    assert collect_sorted_rows(store.read("quarantine"), "record_no", "reason") == [
        (2, "unusable c_custkey"),
        (3, "unusable o_orderkey"),
        (4, "unusable o_custkey"),
    ]


def test_export_is_loaded_into_typed_star_schema(spark, tmp_path):
    files = {
        "locations.csv": ["7,Ys,NULL,Ker,+01:00,x,y,100,5.555,0.5"],
        "members.csv": [tables.make_member_line(country=" null ", age="old")],
        "titles.csv": [
            make_title_line(main_genre=""),
            make_title_line(title_name="A, B"),
        ],
        "viewings.csv": [
            make_viewing_line(watch_seconds=-5),
            make_viewing_line(watch_seconds="0.0"),
            make_viewing_line(title_id=""),
        ],
    }
    viewings_df = loads.load_viewing_files(
        spark, write_text_files(tmp_path / "in", files), tmp_path / "store"
    )
    store = Store(spark, tmp_path / "store")
    assert collect_sorted_rows(
        viewings_df, "watch_seconds", "start_date", "completed"
    ) == [(-5.0, date(2024, 1, 2), True)]
    assert collect_sorted_rows(store.read("titles"), "main_genre", "added_date") == [
        (None, date(2023, 1, 2))
    ]
    assert collect_sorted_rows(store.read("members"), "country", "age") == [
        (None, None)
    ]
    assert collect_sorted_rows(
        store.read("locations"), "location_id", "region", "mean_income"
    ) == [(7, None, Decimal("5.56"))]
    assert store.read("quarantine").count() == 3


def test_text_folders_are_routed_and_audited(spark, tmp_path):
    order = tables.make_order_line()
    order_without_comment = tables.make_order_line(o_comment="")
    write_text_files(
        tmp_path / "order_tbl_lines",
        {"orders.tbl": ["Order ID|x", order, order_without_comment, order, "", "1|2"]},
    )
    write_text_files(
        tmp_path / "viewing_csv_lines", {"members.csv": [tables.make_member_line()]}
    )
    write_text_files(tmp_path / "retail_csv_lines", {})

    routing.write_route_by_field_count(spark, tmp_path, tmp_path / "out")
    assert {
        path.name: read_output_lines(path)
        for path in (tmp_path / "out").glob("routed_to=*")
    } == {
        "routed_to=orders": [order, order],
        "routed_to=customers": [order_without_comment],
        "routed_to=viewings": [tables.make_member_line()],
        "routed_to=ignored": ["1|2"],
    }
    custom_routed_df = routing.route_by_field_count(
        spark, tmp_path, routes={"viewing_csv_lines": {10: "members"}}
    )
    assert collect_sorted_rows(custom_routed_df, "routed_to", "misrouted") == [
        ("members", False)
    ]
    assert collect_sorted_rows(audit.input_file_audit(spark, tmp_path))[0] == (
        "order_tbl_lines",
        "orders.tbl",
        6,
        1,
        1,
        3,
        1,
        1,
    )


def test_mixed_folders_are_routed_by_field_count(spark, tmp_path, caplog):
    export_lines = [
        make_title_line(title_name="Old"),
        make_viewing_line(watch_seconds=7200),
        make_title_line(title_name="New"),
        "x,y",
    ]
    write_text_files(
        tmp_path / "viewing_csv_lines",
        {"dump.txt": export_lines, "people.txt": [tables.make_member_line(age=9)]},
    )
    write_text_files(
        tmp_path / "order_tbl_lines",
        {"a": [tables.make_order_line(), tables.make_order_line(o_comment="")]},
    )

    assert collect_sorted_rows(
        mixed.run_mixed_folder_jobs(spark, tmp_path, tmp_path / "out")
    ) == [
        ("cost_per_viewing_hour", 2, 2, 1, 2.0),
        ("customer_order_comments", 1, 0, 0, None),
        ("top_titles_by_hours", 2, 2, 1, 2.0),
    ]
    assert read_output_lines(tmp_path / "out/top_titles_by_hours") == ["1\t1\tNew\t2.0"]
    rejected_lines = read_output_lines(tmp_path / "out/_rejected/viewing_csv_lines")
    assert rejected_lines == ["ignored/dump.txt\t4\tunknown kind of file\tx,y"]
    assert read_output_lines(tmp_path / "out/_rejected/order_tbl_lines")[0].startswith(
        "customers/a\t2\twrong number"
    )
    assert "has no customers records" in caplog.text


def test_mixed_jobs_match_standalone_jobs_on_lines_routed_by_sql(
    large_spark, odd_data, tmp_path
):
    routing_sql = load_specification("route_by_field_count")
    for table in ("order_tbl_lines", "viewing_csv_lines"):
        routed_lines_sql = f"SELECT record_no, routed_to AS file_name, line FROM {table} JOIN ({routing_sql}) USING (record_no)"
        connect_duckdb(odd_data).sql(
            f"{routed_lines_sql} WHERE source = '{table}'"
        ).write_parquet(str(tmp_path / f"{table}.parquet"))

    for summary in mixed.run_mixed_folder_jobs(large_spark, odd_data).collect():
        is_join = summary.job == "customer_order_comments"
        expected = run_sql(tmp_path, load_specification(summary.job))
        lines = run_sql(
            tmp_path, load_specification("order_lines" if is_join else "export_lines")
        ).to_pylist()
        record_kinds = [line["kind"] for line in lines if line["class"] == "record"]
        input_kinds = ("orders", "customers") if is_join else ("viewings", "titles")
        assert (
            summary[1:4] == (*map(record_kinds.count, input_kinds), expected.num_rows)
            and expected.num_rows
        )
        assert summary.watch_hours == (
            None if is_join else pytest.approx(sum(expected["watch_hours"].to_pylist()))
        )


def test_mixed_jobs_report_zero_counts_for_empty_input(spark, empty_data):
    manifest = collect_sorted_rows(mixed.run_mixed_folder_jobs(spark, empty_data))
    assert [summary[1:] for summary in manifest] == [
        (0, 0, 0, 0.0),
        (0, 0, 0, None),
        (0, 0, 0, 0.0),
    ]


def test_title_repair_writes_valid_csv_and_quarantines_unrepairable_lines(
    spark, tmp_path
):
    lines = [
        make_title_line(title_name='Go, "Ann", Go', secondary_genres="Crime, Drama"),
        make_title_line(title_name="A, B", content_type="Opera"),
        make_title_line(title_name="Fine"),
    ]
    repair.write_repair_title_lines(
        spark,
        write_text_files(tmp_path / "in", {"titles.csv": lines}),
        tmp_path / "out",
    )
    assert list(csv.reader(read_output_lines(tmp_path / "out"))) == [
        [
            "1",
            'Go, "Ann", Go',
            "Film",
            "1",
            "Crime, Drama",
            "1",
            "1",
            "1",
            "1",
            "2023-01-02",
            "1",
        ]
    ]
    assert read_output_lines(tmp_path / "out" / "_unrepaired") == [
        f"titles.csv\t2\tno content type\t{lines[1]}"
    ]
