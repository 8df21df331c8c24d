"""Tests for range-partitioned ordering and timeline operators against plain Python implementations."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallymill.operators import timeline
from tallymill.operators.ordering import (
    with_lag_lead,
    with_row_number,
    with_running_total,
)
from tallymill.operators.ranking import top_n
from tallymill.plans.retail.customers import with_scores
from tests.tables import make_df, collect_sorted_rows


@pytest.fixture
def rows():
    """Return unsorted `(key, id, amount)` tuples. About half have key 1, and some amounts are null."""
    rng = random.Random(0)
    ids = rng.sample(range(10**12), 300)
    return [
        (rng.choice([1, rng.randrange(40)]), row_id, rng.choice([None, -2, 5]))
        for row_id in ids
    ]


def make_amounts_df(spark, rows):
    return make_df(spark, rows, key="int", id="bigint", amount="bigint").repartition(3)


def test_row_numbers_are_consecutive_from_one(either_spark, rows):
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    result_df = with_row_number(
        make_amounts_df(either_spark, rows), [F.desc("key"), "id"]
    )
    assert collect_sorted_rows(result_df) == [
        (position, *row) for position, row in enumerate(sorted_rows, 1)
    ]


def test_running_totals_accumulate_across_partitions(either_spark, rows):
    totals = list(accumulate(amount or 0 for *_, amount in sorted(rows)))
    result_df = with_running_total(
        make_amounts_df(either_spark, rows), ["key", "id"], "amount"
    )
    assert collect_sorted_rows(
        result_df, "position", "running_total", "grand_total"
    ) == [(position, total, totals[-1]) for position, total in enumerate(totals, 1)]


def test_lag_lead_crosses_partition_boundaries_of_hot_key(either_spark, rows):
    expected = []
    for key in sorted({row[0] for row in rows}):
        ids = [None, *sorted(row[1] for row in rows if row[0] == key), None]
        expected += [
            (key, row_number, *ids[row_number - 1 : row_number + 2])
            for row_number in range(1, len(ids) - 1)
        ]
    result_df = with_lag_lead(
        make_amounts_df(either_spark, rows), "key", ["id"], F.col("id")
    )
    assert (
        collect_sorted_rows(result_df, "key", "number", "previous", "id", "next")
        == expected
    )


@pytest.mark.parametrize("n", [0, 7, 20_000, None])
def test_top_n_supports_any_limit(spark, rows, n):
    assert collect_sorted_rows(
        top_n(make_amounts_df(spark, rows), ["key", "id"], n)
    ) == [(rank, *row) for rank, row in enumerate(sorted(rows)[:n], 1)]


@pytest.mark.parametrize(
    "values",
    [[3], [1, 1, 1], [1, 2], [1] * 9 + [2], list(range(11)), [5, 1, 1, 2, 9, 9, 9]],
)
def test_quintile_scores_use_count_of_strictly_lower_values(spark, values):
    def compute_score(sign, value):
        return 1 + 5 * sum(sign * other < sign * value for other in values) // len(
            values
        )

    scored_df = with_scores(
        make_df(spark, zip(values), x="int"), {"up": F.col("x"), "down": -F.col("x")}
    )
    assert collect_sorted_rows(scored_df) == sorted(
        (value, compute_score(1, value), compute_score(-1, value)) for value in values
    )


def test_as_of_join_selects_highest_version_available_at_fact_time(spark):
    fact_df = make_df(
        spark,
        [(1, 9), (1, 10), (1, 25), (1, 30), (2, 99), (None, 99)],
        key="int",
        time="int",
    )
    versions = [
        (1, 10, 5, "a"),
        (1, 20, 4, "stale"),
        (1, 30, 6, None),
        (None, 0, 7, "nobody's"),
    ]
    versions = make_df(spark, versions, key="int", time="int", no="int", plan="string")
    result_df = timeline.join_as_of(
        fact_df, versions, key="key", time="time", order="no"
    )
    assert collect_sorted_rows(result_df) == [
        (None, 99, None),
        (1, 9, None),
        (1, 10, "a"),
        (1, 25, "a"),
        (1, 30, None),
        (2, 99, None),
    ]


def test_merge_spans_merges_nested_spans_and_spans_within_max_gap(spark):
    def make_span(start_hour, end_hour, count):
        return (
            1,
            datetime(2024, 1, 1, start_hour),
            datetime(2024, 1, 1, end_hour),
            count,
        )

    spans = [
        make_span(0, 9, 1),
        make_span(1, 1, 1),
        make_span(11, 11, 1),
        make_span(14, 14, 1),
    ]
    spans = make_df(
        spark, spans, key="int", a="timestamp_ntz", b="timestamp_ntz", n="bigint"
    )
    merged_df = timeline.merge_spans(
        spans, key="key", first="a", last="b", max_gap=timedelta(hours=2)
    )
    assert collect_sorted_rows(merged_df) == [make_span(0, 11, 3), make_span(14, 14, 1)]


def test_inactive_days_count_towards_rolling_windows_and_break_streaks(spark):
    visits = [(1, 1), (1, 2), (2, 2), (3, 4), (1, 5), (1, 6), (1, 7)]
    visits_df = make_df(
        spark, [(key, date(2024, 1, day)) for key, day in visits], key="int", day="date"
    )
    active_counts_df = timeline.count_rolling_distinct(
        visits_df, key="key", day="day", spans={"three": 3}
    )
    assert {day.day: count for day, count in active_counts_df.collect()} == {
        1: 1,
        2: 2,
        4: 3,
        5: 2,
        6: 2,
        7: 1,
    }
    streaks_df = timeline.compute_longest_streaks(visits_df, key="key", day="day")
    assert collect_sorted_rows(streaks_df, "key", "longest_streak") == [
        (1, 3),
        (2, 1),
        (3, 1),
    ]
