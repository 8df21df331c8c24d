"""Tests for rankings, rates and reports built from an export folder of text files."""

from __future__ import annotations

import pytest

from tallymill.plans.exports import rankings, serving
from tests.tables import (
    make_member_line,
    collect_sorted_rows,
    write_text_files,
    make_title_line,
    make_viewing_line,
    read_output_lines,
)


@pytest.fixture
def export(tmp_path):
    return lambda **files: write_text_files(
        tmp_path / "in", {f"{kind}.csv": lines for kind, lines in files.items()}
    )


def make_viewing_lines(*seconds_by_title):
    return [
        make_viewing_line(title_id=title_id, watch_seconds=seconds)
        for title_id, seconds in seconds_by_title
    ]


@pytest.mark.parametrize(
    "ranking", [rankings.top_titles_by_hours, rankings.cost_per_viewing_hour]
)
def test_ranking_keeps_only_top_100_rows(spark, export, ranking):
    ids = range(101, 202)
    source = export(
        viewings=make_viewing_lines(*zip(ids, ids)),
        titles=[make_title_line(title_id=key) for key in ids],
    )
    assert collect_sorted_rows(ranking(spark, source), "rank", "title_id") == list(
        enumerate(range(201, 101, -1), 1)
    )


def test_hours_are_written_in_numeric_order(spark, export, tmp_path):
    source = export(
        viewings=[
            make_viewing_line(start_hour_id=hour, viewing_cost=0.1)
            for hour in (10, 9, 24, "x", "09")
        ]
    )
    serving.write_viewing_cost_by_hour_of_day(spark, source, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["9\t0.2", "10\t0.1", "\t0.2"]
