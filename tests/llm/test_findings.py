"""Test that `attach` left-joins findings to their rows without shuffling unmatched rows."""

from __future__ import annotations

from tallymill.llm.findings import attach
from tallymill.storage.scratch import materialize
from tests.executions import shuffled_rows
from tests.tables import make_df, collect_sorted_rows


def test_attach_matches_left_join(either_spark):
    df = make_df(
        either_spark,
        [(None, 0), (2, 0), *((1, i) for i in range(30))],
        key="bigint",
        no="int",
    )
    finding_rows = [(1, "hot"), (3, "unused"), (None, "null")]
    findings = materialize(
        make_df(either_spark, finding_rows, key="bigint", note="string")
    )
    for right_df in (findings, findings.limit(0)):
        assert collect_sorted_rows(attach(df, right_df, "key")) == collect_sorted_rows(
            df.join(right_df, "key", "left")
        )


def test_unmatched_rows_are_not_shuffled(large_spark):
    findings = large_spark.range(10).selectExpr("id * 7 AS id", "true AS found")
    joined = attach(large_spark.range(5000), findings, "id")
    with shuffled_rows(large_spark) as shuffles:
        rows = joined.collect()
    assert len(rows) == 5000 and sum(bool(row.found) for row in rows) == 10
    assert 0 < sum(map(sum, shuffles)) < 100
