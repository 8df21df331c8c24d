"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallymill.plans.text.sketches import approx_frequent_words
from tallymill.plans.viewing import sketches
from tallymill.specs import load_specification
from tallymill.storage.store import Store
from tests.comparison import connect_duckdb
from tests.tables import collect_sorted_rows


@pytest.fixture(params=["larger_sample_data", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data, sql):
    connection = connect_duckdb(data)
    for view in ("viewing_facts", "current_titles", "word_count_raw"):
        connection.execute(f"CREATE VIEW {view} AS {load_specification(view)}")
    return connection.execute(sql).fetchall()


def assert_close_counts(estimates: dict, exact_counts: dict) -> None:
    """Assert that at least 98% of estimates are within max(5%, 2) of the exact count, and all within max(15%, 4)."""
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert sum(error > max(0.05 * exact, 2) for error, exact in errors) <= 0.02 * len(
        errors
    )
    assert all(error <= max(0.15 * exact, 4) for error, exact in errors)


def index_by_leading_columns(rows) -> dict:
    return {tuple(row[:-1]): row[-1] for row in rows}


def test_frequent_words(either_spark, data):
    counts = dict(run_exact_query(data, "SELECT * FROM word_count_raw"))
    token_count = sum(counts.values())
    rows = approx_frequent_words(either_spark, data).collect()
    assert {word for word, count in counts.items() if count >= token_count / 1000} <= {
        row.word for row in rows
    }
    for word, estimate, total_tokens in rows:
        assert (
            counts[word] >= token_count / 2000 >= abs(estimate - counts[word])
            and total_tokens == token_count
        )


def test_viewers_per_title(spark, data):
    sql = """SELECT title_id, count(*), count(DISTINCT member_id) FROM viewings
             WHERE title_id IS NOT NULL AND member_id IS NOT NULL GROUP BY 1"""
    rows = sketches.approx_viewers_per_title(spark, data).collect()
    assert_close_counts(
        index_by_leading_columns(rows),
        index_by_leading_columns(run_exact_query(data, sql)),
    )


def test_monthly_reach_uses_compact_stored_sketches(spark, data, tmp_path):
    sql = """SELECT country, date_trunc('month', start_date)::DATE AS month,
                    count(DISTINCT start_date), count(DISTINCT member_id)
             FROM viewing_facts JOIN locations USING (location_id)
             WHERE member_id IS NOT NULL AND start_date IS NOT NULL AND country IS NOT NULL
             GROUP BY country, ROLLUP (month)"""
    rows = sketches.approx_monthly_reach(spark, data, tmp_path).collect()
    assert_close_counts(
        index_by_leading_columns(rows),
        index_by_leading_columns(run_exact_query(data, sql)),
    )
    assert (
        Store(spark, tmp_path)
        .read(sketches.DAILY_AUDIENCES_TABLE)
        .filter("length(audience) > 9000")
        .isEmpty()
    )


def test_watch_time_quantiles(spark, data):
    sql = """SELECT main_genre, list(seconds ORDER BY seconds) FROM viewing_facts JOIN current_titles USING (title_id)
             WHERE seconds > 0 GROUP BY 1"""
    durations = dict(run_exact_query(data, sql))
    rows = sketches.approx_watch_time_quantiles(spark, data).collect()
    assert {row.main_genre: row.viewings for row in rows} == {
        genre: len(values) for genre, values in durations.items()
    }
    for genre, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = bisect_left(durations[genre], estimate) + 1
            max_rank = bisect_right(durations[genre], estimate)
            assert (
                min_rank <= max_rank
                and min_rank - 1 - 0.005 * n <= quantile * n <= max_rank + 1 + 0.005 * n
            )


def test_genre_overlap(spark, data):
    sql = """SELECT main_genre, list(DISTINCT member_id) FROM viewings JOIN current_titles USING (title_id)
             WHERE main_genre IS NOT NULL AND member_id IS NOT NULL GROUP BY 1"""
    audiences = {genre: set(members) for genre, members in run_exact_query(data, sql)}
    rows = collect_sorted_rows(sketches.approx_genre_audience_overlap(spark, data))
    assert [row[:2] for row in rows] == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, estimate in rows:
        assert abs(estimate - len(audiences[a] & audiences[b])) <= 2 + 0.06 * len(
            audiences[a] | audiences[b]
        )
