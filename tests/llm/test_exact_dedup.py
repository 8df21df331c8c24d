"""Test that chunk-based deduplication groups exactly the matching texts, even when chunk hashes collide."""

from __future__ import annotations

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.exact_dedup import content_defined_chunks, exact_duplicates
from tests.comparison import assert_meets_specification
from tests.executions import executed_plans
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df
from tests.tables import collect_sorted_rows


def assert_matches_sql_spec(spark, data_dir, rows, **options):
    df = make_documents_df(spark, rows)
    df.select("doc_id", "text").write.parquet(str(data_dir / "documents.parquet"))
    assert_meets_specification(
        exact_duplicates(df, **options), "exact_copies", data_dir
    )


@pytest.mark.parametrize(
    "alphabet",
    ["abcdefghijklmnopqrstuvwxyz", "".join(map(chr, range(0x4E00, 0x9000)))],
    ids=len,
)
def test_chunking_is_lossless_and_stable_under_insertion(spark, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=60_000))
    df = make_documents_df(spark, [(1, text), (2, "inserted" + text)])
    (_, chunks), (_, shifted_chunks) = collect_sorted_rows(
        df.select("doc_id", content_defined_chunks(F.col("text")))
    )
    assert "".join(chunks).encode("latin-1") == text.encode()
    assert len(chunks) > 20 and all(512 <= len(chunk) <= 8192 for chunk in chunks[:-1])
    assert len(set(shifted_chunks) - set(chunks)) <= 2


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\x0bb"),
        (None, "ab\n"),
        (4, "a\u00a0b"),
        (5, "AB"),
        (6, None),
        (7, " "),
    ]
    assert collect_sorted_rows(
        exact_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]


def test_handles_edge_cases_and_long_texts_differing_only_in_suffix(
    either_spark, tmp_path
):
    hot_key_rows = [(doc_id, "hot") for doc_id in range(30, 90)]
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT.replace(" ", "\n\n")),
        (21, LONG_TEXT + "x"),
        *hot_key_rows,
    ]
    assert_matches_sql_spec(either_spark, tmp_path, rows)


def test_distinguishes_hash_collisions_and_reordered_chunks(either_spark, tmp_path):
    orderings = permutations(["aaaaa", "bbbbb", "ccccc", "ddddd"], 3)
    texts = [
        separator.join(ordering) for ordering in orderings for separator in ("", " ")
    ]
    assert_matches_sql_spec(
        either_spark, tmp_path, enumerate(texts), min_bytes=5, max_bytes=5, hash_bits=1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_matches_sql_spec(spark, tmp_path, [])


def test_passthrough_columns_come_first_and_output_columns_override_them(spark):
    result = exact_duplicates(
        make_documents_df(spark, [(1, "a")]), keep=["text", "a.b", "kept", "row"]
    )
    assert result.columns == [
        "text",
        "a.b",
        "row",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert result.first()[:6] == ("a", "extra", "extra", 1, 1, True)


def test_exact_copies_query_matches_sql_spec_without_python_udfs(spark, sample_data):
    with executed_plans(spark) as plans:
        assert_meets_specification(
            queries.exact_copies(spark, sample_data), "exact_copies", sample_data
        )
    assert plans and not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
