"""Streams give the batch result under shuffled arrival, several batches, a crash and restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallymill.storage.store import Store
from tallymill.streaming import completion, feeds, viewings
from tallymill.streaming.runner import LAST_BATCH_KEY, Pace
from tests.comparison import assert_meets_specification
from tests.executions import shuffled_rows
from tests.tables import (
    LARGE_DATA_CONF,
    add_parquet_file,
    make_customer_line,
    make_order_line,
    read_rows,
    collect_sorted_rows,
    make_sale_line,
    create_session,
    write_text_files,
)

STREAM_SOURCE_TABLES = {
    feeds.stream_word_count: "corpus_lines",
    feeds.stream_sales_by_date_category: "retail_csv_lines",
    feeds.stream_customer_order_comments: "order_tbl_lines",
    viewings.stream_dedup_viewings: "viewings",
    viewings.stream_top_titles: "viewings",
    viewings.stream_hourly_viewing_cost: "viewings",
    viewings.stream_member_sessions: "viewings",
    completion.stream_completion_rate: "viewings",
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def crash_at_batch(patch, number: int, *, after_commit: bool) -> None:
    """Stop the stream just before or just after a batch gets into the store."""
    commit = Store.commit

    def crashing(store, *changes, marks):
        if marks.get(LAST_BATCH_KEY) != number or after_commit:
            commit(store, *changes, marks=marks)
        if marks.get(LAST_BATCH_KEY) == number:
            raise OSError("crashed")

    patch.setattr(Store, "commit", crashing)


@pytest.mark.parametrize(
    ("after_commit", "settings"),
    [(True, {}), (False, LARGE_DATA_CONF)],
    ids=["after", "before"],
)
@pytest.mark.parametrize(
    "stream", STREAM_SOURCE_TABLES, ids=lambda stream: stream.__name__
)
def test_a_crash_neither_loses_nor_repeats_rows(
    spark, odd_data, tmp_path, monkeypatch, stream, after_commit, settings
):
    session = create_session(spark, settings)
    data = tmp_path / "data"
    store = tmp_path / "store"
    for dimension in ("titles", "members"):
        add_parquet_file(data, dimension, read_rows(odd_data, dimension))
    rows = read_rows(odd_data, STREAM_SOURCE_TABLES[stream])
    random.Random(3).shuffle(rows)
    add_parquet_file(data, STREAM_SOURCE_TABLES[stream], rows[0::3])
    add_parquet_file(data, STREAM_SOURCE_TABLES[stream], rows[1::3])

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        crash_at_batch(patch, 1, after_commit=after_commit)
        stream(session, data, store, pace=ONE_FILE_PER_BATCH)
    add_parquet_file(data, STREAM_SOURCE_TABLES[stream], rows[2::3])
    assert_meets_specification(
        stream(session, data, store, pace=ONE_FILE_PER_BATCH), stream.__name__, odd_data
    )
    assert Store(spark, store).marks[LAST_BATCH_KEY] == 2


def test_a_word_keeps_the_count_it_had_before_it_was_frequent(spark, tmp_path):
    for name, expected in (
        ("a.txt", []),
        ("b.txt", [("planet", 12)]),
        ("b.txt", [("planet", 12)]),
    ):
        source = write_text_files(tmp_path / "in", {name: ["Planet! " * 6]})
        assert (
            collect_sorted_rows(
                feeds.stream_word_count(spark, source, tmp_path / "store")
            )
            == expected
        )


def test_a_file_counts_however_old_its_timestamp(spark, tmp_path):
    source = write_text_files(tmp_path / "in [1]", {"new.txt": ["planet " * 10]})
    feeds.stream_word_count(spark, source, tmp_path / "store")
    write_text_files(tmp_path / "in [1]", {"restored.txt": ["planet"]})
    os.utime(f"{source}/restored.txt", (10**9, 10**9))
    assert collect_sorted_rows(
        feeds.stream_word_count(spark, source, tmp_path / "store")
    ) == [("planet", 11)]


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        viewings.stream_dedup_viewings(spark, tmp_path)


def test_a_running_stream_picks_up_new_files(spark, tmp_path):
    source = write_text_files(tmp_path / "in", {})
    store = tmp_path / "store"
    session = create_session(spark, {})
    with ThreadPoolExecutor(1) as pool:
        result = pool.submit(
            feeds.stream_word_count,
            session,
            source,
            store,
            pace=Pace(every="100 milliseconds"),
        )
        try:
            for batch in range(2):
                write_text_files(tmp_path, {"draft": ["planet " * 6]})
                (tmp_path / "draft").rename(f"{source}/{batch}.txt")
                deadline = time.monotonic() + 120
                while Store(spark, store).marks.get(LAST_BATCH_KEY) != batch:
                    assert time.monotonic() < deadline and not result.done()
                    time.sleep(0.1)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(result.result()) == [("planet", 12)]


def test_unusable_retail_lines_are_quarantined_once(spark, tmp_path, monkeypatch):
    source = write_text_files(
        tmp_path / "in",
        {"a.csv": ["Row ID", make_sale_line(), make_sale_line(sales="n/a"), "cut"]},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_at_batch(patch, 0, after_commit=True)
        feeds.stream_sales_by_date_category(spark, source, tmp_path / "store")
    assert collect_sorted_rows(
        feeds.stream_sales_by_date_category(spark, source, tmp_path / "store"),
        "records",
    ) == [(1,)]
    assert collect_sorted_rows(
        Store(spark, tmp_path / "store").read(feeds.QUARANTINE_TABLE),
        "file_name",
        "record_no",
        "reason",
    ) == [
        ("a.csv", 3, "unusable sales"),
        ("a.csv", 4, "wrong number of fields"),
    ]


def test_a_customer_that_turns_hot_after_an_empty_start_is_spread_over_the_tasks(
    large_spark, tmp_path
):
    large_spark.conf.set("spark.sql.shuffle.partitions", "16")
    source = write_text_files(tmp_path / "in", {})
    store = tmp_path / "store"
    assert feeds.stream_customer_order_comments(large_spark, source, store).isEmpty()
    write_text_files(
        tmp_path / "in",
        {
            "orders.tbl": [
                make_order_line(o_custkey=7, o_comment=no) for no in range(1, 2001)
            ]
        },
    )
    assert feeds.stream_customer_order_comments(large_spark, source, store).isEmpty()

    write_text_files(
        tmp_path / "in",
        {"customers.tbl": [make_customer_line(c_custkey=7, c_name="Seven")]},
    )
    pairs = feeds.stream_customer_order_comments(large_spark, source, store)
    assert collect_sorted_rows(pairs) == [
        (2001, no, "Seven", str(no)) for no in range(1, 2001)
    ]
    assert (
        max(
            rows
            for _, rows in pairs.groupBy(F.col("_metadata.file_name")).count().collect()
        )
        < 2000 / 4
    )


@pytest.mark.parametrize(
    ("stream", "table", "related_rows"),
    [
        (viewings.stream_dedup_viewings, viewings.VIEWING_LOG_TABLE, 0),
        (viewings.stream_member_sessions, viewings.SESSIONS_TABLE, 0),
        # The current members are worked out once, when the stream starts.
        (completion.stream_completion_rate, completion.FIRST_VIEWINGS_TABLE, 3000),
    ],
    ids=["copies", "sittings", "completion"],
)
def test_a_late_row_leaves_unrelated_history_alone(
    large_spark, tmp_path, stream, table, related_rows
):
    def viewing(viewing_id, member_id, day, hour):
        row = {
            "viewing_id": viewing_id,
            "member_id": member_id,
            "title_id": 1,
            "start_date_id": f"202401{day:02d}",
        }
        return row | {
            "start_hour_id": hour,
            "is_complete": str(hour),
            "loaded_at": datetime(2024, 1, 31),
        }

    add_parquet_file(
        tmp_path, "titles", [{"record_no": 1, "title_id": 1, "main_genre": "Drama"}]
    )
    add_parquet_file(
        tmp_path,
        "members",
        [{"record_no": no, "member_id": no, "country": "Ys"} for no in range(3000)],
    )
    add_parquet_file(
        tmp_path, "viewings", [viewing(no, no, 1 + no % 10, 0) for no in range(3000)]
    )
    stream(large_spark, tmp_path, tmp_path / "store")
    before = set(Store(large_spark, tmp_path / "store").segments(table))

    with shuffled_rows(large_spark) as shuffles:
        result = stream(
            large_spark,
            add_parquet_file(tmp_path, "viewings", [viewing(-1, 20, 1, 1)]),
            tmp_path / "store",
        )
    assert_meets_specification(result, stream.__name__, tmp_path)
    assert sum(map(sum, shuffles)) < 30 + related_rows
    rewritten = before - set(Store(large_spark, tmp_path / "store").segments(table))
    assert {segment.partition for segment in rewritten} <= {"2024-01-01"}


def test_a_row_is_late_only_past_48_hours(spark, tmp_path):
    def viewing(viewing_id, hour, microsecond):
        row = {
            "viewing_id": viewing_id,
            "start_date_id": "20240101",
            "start_hour_id": hour,
        }
        return row | {
            "viewing_cost": Decimal(2),
            "loaded_at": datetime(2024, 1, 3, 5, 0, 0, microsecond),
        }

    data = add_parquet_file(
        tmp_path,
        "viewings",
        [viewing(1, 5, 0), viewing(2, 5, 1), viewing(3, 24, 0), viewing(4, None, 0)],
    )
    totals = viewings.stream_hourly_viewing_cost(spark, data, tmp_path / "store")
    assert collect_sorted_rows(totals, "viewings", "total_cost", "late_viewings") == [
        (1, 2.0, 1)
    ]
    set_aside = Store(spark, tmp_path / "store").read(viewings.EXCLUDED_VIEWINGS_TABLE)
    assert collect_sorted_rows(set_aside, "viewing_id", "reason") == [
        (2, "late"),
        (3, "no valid start"),
        (4, "no valid start"),
    ]


def test_a_late_viewing_joins_two_sittings(spark, tmp_path):
    for hours, expected in (
        ([1, 5, 8], [(1, 1), (5, 5), (8, 8)]),
        ([3], [(1, 5), (8, 8)]),
    ):
        rows = [
            {"member_id": 1, "start_date_id": "20240101", "start_hour_id": hour}
            for hour in hours
        ]
        sittings = viewings.stream_member_sessions(
            spark, add_parquet_file(tmp_path, "viewings", rows), tmp_path / "store"
        )
        assert [
            (first.hour, last.hour)
            for first, last in collect_sorted_rows(
                sittings, "first_start", "last_start"
            )
        ] == expected


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (viewings.stream_member_sessions, viewings.SESSIONS_TABLE),
        (completion.stream_completion_rate, "first_viewings"),
    ],
)
def test_a_much_later_viewing_leaves_stored_files_alone(
    large_spark, tmp_path, stream, table
):
    add_parquet_file(
        tmp_path, "titles", [{"record_no": 1, "title_id": 1, "main_genre": "Drama"}]
    )
    add_parquet_file(
        tmp_path, "members", [{"record_no": 1, "member_id": 1, "country": "Ys"}]
    )
    files = []
    for day in (1, 9):
        row = {
            "viewing_id": day,
            "member_id": 1,
            "title_id": 1,
            "start_date_id": f"2024010{day}",
            "start_hour_id": 0,
        }
        stream(
            large_spark,
            add_parquet_file(tmp_path, "viewings", [row]),
            tmp_path / "store",
        )
        files.append(set(Store(large_spark, tmp_path / "store").segments(table)))
    assert files[0] < files[1]


@pytest.mark.parametrize(
    "stream", STREAM_SOURCE_TABLES, ids=lambda stream: stream.__name__
)
def test_a_stream_to_which_nothing_has_come_gives_no_rows(spark, tmp_path, stream):
    for dimension in ("titles", "members"):
        add_parquet_file(tmp_path, dimension, [])
    (tmp_path / f"{STREAM_SOURCE_TABLES[stream]}.parquet").mkdir()
    assert stream(spark, tmp_path).isEmpty()


def test_a_store_without_its_checkpoint_is_refused(spark, odd_data, tmp_path):
    Store(spark, tmp_path).commit(marks={LAST_BATCH_KEY: 4})
    with pytest.raises(RuntimeError, match="checkpoint"):
        feeds.stream_word_count(spark, odd_data, tmp_path)
