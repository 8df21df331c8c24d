"""Test that sequence packing picks the best-fit bin, places each token once and respects source and cluster limits."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_sequences,
    pack_documents,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, with_clashing_columns
from tests.tables import make_df, read_rows, collect_sorted_rows

GROUPS = st.none() | st.integers(0, 4)


def items(spark, rows):
    return with_clashing_columns(
        make_df(
            spark, rows, doc_id="bigint", n_tokens="int", source="string", cluster="int"
        )
    )


def assert_valid_packing(placements, lengths, capacity, max_per_source) -> float:
    """Validate placements against the `(doc_id, n_tokens)` pairs and packing constraints, and return the fill ratio."""
    pieces = placements.orderBy("sequence_offset").collect()
    sequences = defaultdict(list)
    assert Counter(
        (piece.doc_id, piece.token_start, piece.n_tokens) for piece in pieces
    ) == Counter(
        (doc_id, start, min(capacity, size - start))
        for doc_id, size in lengths
        for start in range(0, size or 1, capacity)
    )
    for piece in pieces:
        assert (piece.sequence_id is None) == (piece.n_tokens == 0)
        sequences[piece.sequence_id].append(piece)
    sequences.pop(None, None)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.n_tokens for piece in sequence), initial=0)
        assert [
            piece.sequence_offset for piece in sequence
        ] == offsets and end <= capacity
        for column, limit in (("source", max_per_source), ("cluster", 1)):
            assert all(
                n <= limit
                for value, n in Counter(piece[column] for piece in sequence).items()
                if value is not None
            )
    return sum(size for _, size in lengths) / (capacity * len(sequences))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 10), GROUPS, GROUPS), min_size=1, max_size=40),
    st.integers(1, 3),
)
def test_best_fit_matches_brute_force(pieces, max_per_source):
    actual = [bin_index for bin_index, _ in best_fit(*zip(*pieces), 10, max_per_source)]
    assert actual == brute_force.pack_best_fit(pieces, 10, max_per_source)


def test_skips_bins_with_source_or_cluster_conflicts(spark):
    rows = [
        (1, 9, "a", 1),
        (2, 8, "b", 2),
        (3, 7, "c", 3),
        (4, 6, "d", 4),
        (5, 1, "a", 2),
    ]
    placements = pack_sequences(items(spark, rows), capacity=10, max_per_source=1)
    assert collect_sorted_rows(placements, "doc_id", "sequence_id", "sequence_offset")[
        2:
    ] == [(3, 2, 0), (4, 3, 0), (5, 2, 7)]


@pytest.mark.parametrize("max_per_source", [1, 4])
def test_skewed_sources_clusters_and_duplicate_rows_are_spread_across_shards(
    spark, large_spark, max_per_source
):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            rng.randrange(1, 130),
            f"s{doc_id % 3 and doc_id % 20}",
            doc_id % 3 and doc_id,
        )
        for doc_id in range(2000)
    ]
    rows += [(7, 40, None, None)] * 1000
    options = {"capacity": 100, "max_per_source": max_per_source, "shard_pieces": 300}
    placements = pack_sequences(items(spark, rows), **options)
    assert (
        assert_valid_packing(placements, [row[:2] for row in rows], 100, max_per_source)
        > 0.9
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in placements.collect()).values())
        < 400
    )
    assert collect_sorted_rows(placements) == collect_sorted_rows(
        pack_sequences(items(large_spark, rows[::-1]).repartition(5), **options)
    )


def test_assembles_sequences_from_placements(spark):
    encoded = spark.sql(
        "VALUES (1, sequence(10, 16)), (2, array(20, 21)), (3, array()) AS t(doc_id, ids)"
    )
    placements = pack_sequences(
        encoded.selectExpr(
            "*", "size(ids) AS n_tokens", "NULL AS source", "NULL AS cluster"
        ),
        capacity=5,
    )
    assert collect_sorted_rows(assemble_sequences(placements, encoded)) == [
        (0, [10, 11, 12, 13, 14], [1], [0]),
        (1, [15, 16, 20, 21], [1, 2], [0, 2]),
    ]


def test_packs_edge_case_documents(spark):
    rows = [(doc_id, text, doc_id and "web") for doc_id, text in EDGE_CASE_ROWS]
    corpus = with_clashing_columns(
        make_df(spark, rows, doc_id="bigint", text="string", source="string")
    )
    lengths = [
        (doc_id, len(brute_force.WORD_PATTERN.findall(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_valid_packing(pack_documents(corpus), lengths, 2048, 4)


def test_handles_items_without_tokens_and_empty_input(spark):
    placements = pack_sequences(items(spark, [(1, None, "a", 1), (2, -5, None, None)]))
    assert collect_sorted_rows(placements, "doc_id", "sequence_id", "n_tokens") == [
        (1, None, 0),
        (2, None, 0),
    ]
    assert pack_sequences(items(spark, [])).isEmpty()


def test_packed_sequences_query_on_sample_data(spark, sample_data):
    rows = read_rows(sample_data, "documents")
    lengths = [
        (row["doc_id"], len(brute_force.WORD_PATTERN.findall(row["text"])))
        for row in rows
    ]
    assert (
        assert_valid_packing(
            queries.packed_sequences(spark, sample_data), lengths, 2048, 4
        )
        > 0.95
    )
