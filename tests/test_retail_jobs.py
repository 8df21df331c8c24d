"""End-to-end tests for the retail and order jobs, from input text files to output files."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from tallymill.errors import ReconciliationError
from tallymill.plans.orders import customer_orders
from tallymill.plans.retail import sorting, totals
from tallymill.plans.retail.batch import run_retail_jobs
from tests.tables import (
    make_customer_line,
    make_order_line,
    collect_sorted_rows,
    make_sale_line,
    write_text_files,
    read_output_lines,
)


@pytest.fixture
def retail(tmp_path):
    return lambda *lines: write_text_files(
        tmp_path / "in", {"shop.csv": ["Row ID,Order ID", *lines, ""]}
    )


def test_profit_is_grouped_by_customer_name_and_rejected_lines_are_reported(
    spark, retail, tmp_path, caplog
):
    name = '"Lee, ""Al"""'
    source = retail(
        make_sale_line(customer_id="A", customer_name=name, profit="10.10"),
        make_sale_line(customer_id="B", customer_name=name, profit="-3.05"),
        make_sale_line(profit="$4"),
        make_sale_line(product_name="nuts, large"),
    )
    totals.write_profit_by_customer(spark, source, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ['Lee, "Al"\t7.05']
    reasons = [
        line.split("\t")[2]
        for line in read_output_lines(tmp_path / "out" / "_rejected")
    ]
    assert reasons == ["unusable profit", "wrong number of fields"]
    assert "2 lines" in caplog.text
    assert collect_sorted_rows(
        totals.profit_by_customer(spark, source, key="customer_id")
    ) == [("A", 10.1), ("B", -3.05)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            totals.write_sales_by_date_state,
            ["1/10/23|1\t4.0", "1/2/23|Ash\t3.0", "|1\t8.0"],
        ),
        (
            totals.write_sales_by_date_postal_code,
            ["1/10/23|1\t4.0", "1/2/23|010\t1.0", "1/2/23|10\t2.0", "|1\t8.0"],
        ),
        (
            totals.write_sales_by_date_category,
            ["1/10/23|1\t4.0", "1/2/23|1\t3.0", "|1\t8.0"],
        ),
    ],
)
def test_daily_sales_are_written_in_key_byte_order(
    spark, retail, tmp_path, job, expected
):
    source = retail(
        make_sale_line(order_date="1/2/23", state="Ash", postal_code="010", sales=1),
        make_sale_line(order_date="01/02/23", state="Ash", postal_code="10", sales=2),
        make_sale_line(order_date="1/10/23", sales=4),
        make_sale_line(order_date="2/30/23", sales=8),
    )
    job(spark, source, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == expected


def test_order_stats_include_orders_without_valid_quantity(spark, retail, tmp_path):
    items = [
        ("A", "p:1", 2),
        ("A", "p:1", 3),
        ("A", "p2", 1),
        ("A", "p3", ""),
        ("B", "p:1", "x"),
    ]
    source = retail(
        *(
            make_sale_line(order_id=order, product_id=product, quantity=qty)
            for order, product, qty in items
        )
    )
    totals.write_order_stats(spark, source, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == [
        "A\tProduits distincts: 2, Quantité totale: 6.0",
        "B\tProduits distincts: 0, Quantité totale: 0.0",
    ]


def test_sort_by_key_is_lexicographic_and_stable(large_spark, retail, tmp_path):
    lines = [
        make_sale_line(row_id=i, state=key)
        for i, key in enumerate(["10", "", "9", "a", "9", "B"])
    ]
    sorting.write_sort_by_key_desc(
        large_spark, retail(*lines), tmp_path / "out", key="state"
    )
    expected = [("a", 3), ("B", 5), ("9", 2), ("9", 4), ("10", 0), ("", 1)]
    assert read_output_lines(tmp_path / "out") == [
        f"{key}\t{lines[i]}" for key, i in expected
    ]


def test_interrupted_run_resumes_unfinished_jobs(spark, retail, tmp_path, monkeypatch):
    source = retail(
        make_sale_line(sales=2.5), make_sale_line(order_id=2, state="x", profit=-3)
    )
    run_dir = tmp_path / "run"
    expected = collect_sorted_rows(run_retail_jobs(spark, source))

    def fail_after_partial_write(sales):
        write_text_files(run_dir / "order_stats", {"part-00000.txt": ["1\t999.0"]})
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setitem(
            totals.JOBS,
            "order_stats",
            replace(totals.ORDER_JOB, render=fail_after_partial_write),
        )
        run_retail_jobs(spark, source, run_dir)
    assert not (run_dir / "manifest.json").exists()

    assert collect_sorted_rows(run_retail_jobs(spark, source, run_dir)) == expected
    folders = {
        entry["job"]: entry["folder"]
        for entry in json.loads((run_dir / "manifest.json").read_text())
    }
    assert folders == {name: name for name in totals.JOBS} | {
        "order_stats": "order_stats-2"
    }

    files = set(run_dir.rglob("*"))
    assert collect_sorted_rows(run_retail_jobs(spark, source, run_dir)) == expected
    assert set(run_dir.rglob("*")) == files


def test_reconciliation_fails_when_input_changes(spark, retail, tmp_path):
    summary_df = run_retail_jobs(
        spark,
        retail(make_sale_line(sales=1)),
        tmp_path / "run",
        jobs=["sales_by_date_state"],
    )
    assert collect_sorted_rows(summary_df) == [("sales_by_date_state", 1, 1.0)]
    with pytest.raises(ReconciliationError):
        run_retail_jobs(
            spark,
            retail(make_sale_line(sales=2)),
            tmp_path / "run",
            jobs=["sales_by_date_category"],
        )


def test_unknown_job_raises(spark, retail):
    with pytest.raises(ValueError, match="unknown retail jobs"):
        run_retail_jobs(spark, retail(), jobs=["order_stats", "typo"])


def test_order_comments_can_be_sorted_lexicographically_by_key(spark, tmp_path):
    files = {
        "customers.tbl": [
            make_customer_line(c_custkey=key, c_name=key) for key in (3, 25, 149)
        ],
        "orders.tbl": [
            make_order_line(o_custkey=key, o_comment="x") for key in (3, 25, 149)
        ],
    }
    source = write_text_files(tmp_path / "in", files)
    customer_orders.write_customer_order_comments(
        spark, source, tmp_path / "out", by_key=True
    )
    assert read_output_lines(tmp_path / "out") == ["149\tx", "25\tx", "3\tx"]


def test_customer_order_join_and_union_preserve_duplicates(spark, tmp_path):
    customers = [
        make_customer_line(c_custkey=key, c_name=name)
        for key, name in [(25, "A"), ("025", "B"), (149, "C")]
    ]
    orders = [
        make_order_line(o_custkey=key, o_comment=text)
        for key, text in [(25, "x"), (25, "x"), (25, ""), (3, "y")]
    ]
    source = write_text_files(
        tmp_path / "in", {"customers.tbl": customers, "orders.tbl": orders}
    )

    customer_orders.write_customer_order_comments(spark, source, tmp_path / "pairs")
    assert sorted(read_output_lines(tmp_path / "pairs")) == [
        "A\t",
        "A\tx",
        "A\tx",
        "B\t",
        "B\tx",
        "B\tx",
    ]
    customer_orders.write_union_tagged_sources(spark, source, tmp_path / "tagged")
    assert [
        line.rpartition("\t")[0] for line in read_output_lines(tmp_path / "tagged")
    ] == [
        "C\t149\tC",
        "C\t25\tA",
        "C\t25\tB",
        "O\t25\tx",
        "O\t25\tx",
        "O\t25\t",
        "O\t3\ty",
    ]
