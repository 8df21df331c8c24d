"""Test SimHash fingerprints, the covering-code search and connected components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import covering, queries
from tallymill.llm.simhash import near_duplicates, simhash
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, generate_text
from tests.tables import make_df, read_rows, collect_sorted_rows


@settings(deadline=None, database=None)
@given(st.text("aAbZÉé🎬 \t\n\x0b\x1c\u00a0", max_size=40), st.integers(1, 4))
def test_fingerprints_match_brute_force(text, shingle_size):
    assert simhash(text.encode(), shingle_size) == brute_force.simhash(
        text, shingle_size
    )


def test_every_fingerprint_has_a_codeword_within_covering_radius():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    codewords = covering.nearest_codewords(fingerprints)
    assert (
        not covering.compute_syndromes(codewords).any()
        and np.bitwise_count(codewords ^ fingerprints).max() == covering.COVERING_RADIUS
    )


@pytest.mark.parametrize(
    ("threshold", "cell_bits"), [(0, 11), (1, 15), (2, 3), (2, 11), (3, 11)]
)
def test_finds_each_pair_within_hamming_threshold_exactly_once(
    spark, threshold, cell_bits
):
    rng = random.Random(threshold)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    fingerprints = set(centres) | {1 << bit for bit in range(64)}
    for centre in centres:
        flippable_bits = [0, 63, *rng.sample(range(1, 63), 4)]
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(1, 4)))
            for _ in range(10)
        }

    fingerprints_df = make_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        fingerprint="bigint",
    )
    pairs = covering.find_hamming_pairs(
        fingerprints_df, threshold, cell_bits=cell_bits
    ).collect()
    expected = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= threshold
    ]
    assert sorted((a % 2**64, b % 2**64) for a, b in pairs) == expected


def assert_equals_brute_force(result_df, rows):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    labels = brute_force.find_components(fingerprints, 2)
    assert collect_sorted_rows(result_df) == sorted(
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            label,
            list(labels.values()).count(label),
            label == doc_id,
        )
        for doc_id, label in labels.items()
    )
    return max(
        (fingerprints[doc_id] ^ fingerprints[label]).bit_count()
        for doc_id, label in labels.items()
    )


def test_near_duplicates_are_grouped_transitively(either_spark):
    words = generate_text(0, 700).split()
    texts = (
        [" ".join(words[start : start + 500]) for start in range(60)]
        + [generate_text(1)] * 40
        + [generate_text(2)]
    )
    rows = list(zip(random.Random(0).sample(range(-200, 200), len(texts)), texts))
    assert (
        assert_equals_brute_force(
            near_duplicates(make_documents_df(either_spark, rows)), rows
        )
        > 2
    )


def test_handles_edge_case_rows(spark):
    result_df = near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(result_df, "doc_id", "fingerprint") == sort_rows(
        (doc_id, f"{brute_force.simhash(text):016x}") for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(
        result_df.filter("component_size > 1"), "doc_id", "component_id", "kept"
    ) == [
        (None, 1, False),
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        (6, 6, False),
        (6, 6, True),
    ]
    assert (
        result_df.filter(
            "component_size = 1 AND kept AND component_id <=> doc_id"
        ).count()
        == len(EDGE_CASE_ROWS) - 6
    )


def test_empty_table_returns_no_rows(spark):
    assert near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_data, "documents")]
    assert_equals_brute_force(queries.near_copies(spark, sample_data), rows)
