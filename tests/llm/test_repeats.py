"""Test suffix arrays against a naive sort, and repeat removal against a brute-force count of all windows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries, repeats
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
)
from tests.tables import read_rows, collect_sorted_rows


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=50).map(bytes) | st.binary(),
    st.integers(1, 4),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repetitions):
    text = pattern * repetitions
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_order]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_lcp_array(data, suffix_order)[suffix_order].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    previous, text = b"b", b"a"
    while len(text) < 5000:
        previous, text = text, text + previous
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    "symbols", [b"a", b"ab", b"abcdefgh", bytes(range(256))], ids=len
)
def test_suffix_array_handles_long_inputs_with_symbol_runs(symbols):
    rng = random.Random(0)
    text = b"".join(
        bytes([rng.choice(symbols)]) * rng.choice([1] * 30 + [40]) for _ in range(3000)
    )
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(st.sampled_from([0, 1, 256, 65_535, 65_536]), max_size=50),
    st.integers(1, 4),
)
def test_lcp_array_supports_multibyte_symbols(pattern, repetitions):
    text = pattern * repetitions
    data = np.array(text, np.int32)
    suffix_order = suffix_array(data)
    suffixes = [text[start:] for start in suffix_order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert permuted_lcp_array(data, suffix_order)[suffix_order].tolist() == expected_lcp


def get_segments(texts, window):
    """Segment the texts in one batch and return `(text index, offset, size, anchor, recurs, bytes)` per segment."""
    concatenated = repeats._ConcatenatedTexts(texts, window)
    starts, sizes, anchors, recurs = repeats._split_into_segments(
        concatenated.units(), window.length, 2, concatenated.bounds
    ).T
    text_indices = np.searchsorted(concatenated.bounds, starts, "right") - 1
    return list(
        zip(
            text_indices,
            starts - concatenated.bounds[text_indices],
            sizes,
            anchors,
            recurs,
            concatenated.excerpts(starts, sizes),
        )
    )


_BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b ", b"a ", b" ", b"\r\n\t\x0b\x0c", b"\x00\x1c\xa0", b"abcdefgh"]
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(_BYTE_FRAGMENTS, max_size=40).map(b"".join), max_size=6),
    st.integers(2, 6),
    st.booleans(),
)
def test_batch_segmentation_matches_per_text_segmentation_and_covers_all_windows(
    texts, length, word_level
):
    window = repeats._WindowConfig(length, word_level)
    tokenize = bytes.split if word_level else bytes
    segments = get_segments(texts, window)
    assert segments == [
        (i, *row[1:])
        for i, text in enumerate(texts)
        for row in get_segments([text], window)
    ]
    assert all(
        tokenize(data) == tokenize(texts[i])[offset : offset + size]
        for i, offset, size, _, _, data in segments
    )
    covered_windows = [
        (i, offset + step)
        for i, offset, size, *_ in segments
        for step in range(size - length + 1)
    ]
    assert covered_windows == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(tokenize(text)) - length + 1)
    ]


def get_intact_characters(text, spans):
    """Return the characters whose bytes all lie outside the removed spans."""
    data = bytearray((text or "").encode())
    for start, stop in spans:
        data[start:stop] = b"\xff" * (stop - start)
    return data.decode(errors="ignore")


def assert_equals_brute_force(spark, rows, length, **options):
    result_df = remove_repeats(make_documents_df(spark, rows), length=length, **options)
    reference = brute_force.remove_repeated_spans(
        [row[1] for row in rows], length, options.get("words")
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            sum(b - a for a, b in spans),
            spans,
            kept_bytes,
            get_intact_characters(text, spans),
        )
        for (doc_id, text), (kept_bytes, spans) in zip(rows, reference)
    ]
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "spans",
        "kept_bytes",
        "text",
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_removes_all_occurrences_without_matching_across_document_boundaries(spark):
    texts = ["xABCDy", "ABCDz", "mmmmm", "nnnn", "12", "34", "1234", "éPQRé", "©PQRè"]
    result_df = remove_repeats(make_documents_df(spark, enumerate(texts)), length=4)
    assert [
        row[1:] for row in collect_sorted_rows(result_df, "doc_id", "text", "n_removed")
    ] == [
        ("xy", 4),
        ("z", 4),
        ("", 5),
        ("nnnn", 0),
        ("12", 0),
        ("34", 0),
        ("1234", 0),
        # The match also includes the last byte of the first character and the first byte of the last character.
        ("", 5),
        ("", 5),
    ]


@pytest.mark.parametrize(("length", "crowd"), [(1, 9), (13, 2), (40, 1024)])
def test_repetitive_texts_in_many_small_shards(large_spark, length, crowd):
    rng = random.Random(length)
    fragments = [
        "a" * 45,
        "ab" * 30,
        "abc",
        "é",
        "b",
        *(generate_text(seed, 7) for seed in range(9)),
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(7))))
        for doc_id in range(40)
    ]
    assert_equals_brute_force(large_spark, rows, length, shard_bytes=500, crowd=crowd)


def test_edge_case_rows_and_passages_at_byte_threshold(spark):
    ascii_text = LONG_TEXT.replace("é", "e")
    below_threshold = ascii_text[:399]
    at_threshold = ascii_text[500:900]
    passages = [
        (20, f"[{below_threshold}]"),
        (21, f"({below_threshold})"),
        (22, f"[{at_threshold}]"),
        (23, f"({at_threshold})"),
    ]
    cross_block_row = 24, LONG_TEXT.encode()[65_000:66_500].decode(errors="ignore")
    assert_equals_brute_force(
        spark,
        [
            *EDGE_CASE_ROWS,
            *passages,
            cross_block_row,
            (25, "z" * 200_000),
            (26, "y" * 401),
        ],
        400,
    )


@pytest.mark.parametrize(("words", "crowd"), [(1, 9), (9, 2)])
def test_removes_both_word_level_and_byte_level_repeats(large_spark, words, crowd):
    rng = random.Random(words)
    fragments = [
        "a " * 12,
        "a\tb\n" * 6,
        "x" * 70,
        "é\u00a0\x1c",
        " \r\n",
        *(generate_text(seed, 5) for seed in range(9)),
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(9))))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(
        large_spark, rows, 70, words=words, shard_bytes=500, crowd=crowd
    )


def test_edge_case_rows_and_passages_at_word_threshold(spark):
    words = LONG_TEXT.split()
    below_threshold = words[:50]
    at_threshold = words[100:151]
    cross_block = words[65_500:65_620]
    passages = [
        (20 + i, "\n".join(tokens))
        for i, tokens in enumerate([below_threshold, at_threshold, cross_block])
    ]
    assert_equals_brute_force(
        spark,
        [*EDGE_CASE_ROWS, *passages, (25, "z " * 51), (26, "y " * 52)],
        400,
        words=51,
    )


def test_word_level_repeats_can_be_reported_without_removal(either_spark):
    rng = random.Random(0)
    fragments = [
        "a " * 12,
        "a\tb\n" * 6,
        "x" * 70,
        "é\u00a0\x1c",
        " \r\n",
        *(generate_text(seed, 5) for seed in range(9)),
    ]
    rows = [
        *EDGE_CASE_ROWS[:-1],
        *(
            (doc_id, "".join(rng.choices(fragments, k=rng.randrange(9))))
            for doc_id in range(20, 80)
        ),
    ]
    texts = [text for _, text in rows]
    reference = brute_force.remove_repeated_spans(texts, 70)
    passages = brute_force.find_repeated_passages(texts, 9)
    result_df = remove_repeats(
        make_documents_df(either_spark, rows), length=70, words=9, cut_words=False
    )
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "spans",
        "kept_bytes",
        "text",
        "passages",
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "kept_bytes", "spans", "passages"
    ) == sort_rows(
        (doc_id, kept_bytes, spans, passage_spans)
        for (doc_id, _), (kept_bytes, spans), passage_spans in zip(
            rows, reference, passages
        )
    )


def test_disabling_cut_words_requires_words_option(spark):
    with pytest.raises(ValueError, match="needs words"):
        remove_repeats(make_documents_df(spark, []), cut_words=False)


def test_whitespace_variants_of_a_passage_are_searched_once(spark, monkeypatch):
    original_search = repeats._search_shards
    copy_counts = []

    def search_spy(segments, *args):
        copy_counts.extend(row.copies for row in segments.collect())
        return original_search(segments, *args)

    monkeypatch.setattr(repeats, "_search_shards", search_spy)
    rows = [
        (doc_id, " ".join(map(str, range(51))).replace(" ", "\r\n", doc_id))
        for doc_id in range(50)
    ]
    assert_equals_brute_force(spark, rows, 400, words=51)
    assert copy_counts == [len(rows)]


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    original_search = repeats._search_shards
    max_anchor_counts = []

    def search_spy(segments, *args):
        max_anchor_counts.append(
            segments.groupBy("anchor").count().groupBy().max("count").first()[0] or 0
        )
        return original_search(segments, *args)

    monkeypatch.setattr(repeats, "_search_shards", search_spy)
    rows = [
        (
            seed,
            f"{generate_text(seed, 40)} {generate_text(9002, 90)} {generate_text(seed + 1000, 40)}",
        )
        for seed in range(3, 200)
    ]
    assert_equals_brute_force(spark, rows, 400, crowd=10)
    assert len(max_anchor_counts) > 1 and max(max_anchor_counts) <= 10


def test_subdivided_segment_yields_one_span_per_occurrence(spark, monkeypatch):
    original_attach, span_counts = repeats.attach, []

    def attach_spy(texts, spans, key):
        span_counts.extend(len(row.spans) for row in spans.collect())
        return original_attach(texts, spans, key)

    monkeypatch.setattr(repeats, "attach", attach_spy)
    # Synthetic data: near-duplicates of one text, each with a different word replaced.
    words = generate_text(9003, 150).split()
    rows = [
        (i, " ".join([*words[:i], f"<{i}>", *words[i + 1 :]]))
        for i in range(len(words))
    ]
    assert_equals_brute_force(spark, rows, 400, crowd=2)
    assert (
        0
        < sum(span_counts)
        <= sum(
            len(list(repeats._split_into_segments(text.encode(), 400, 128)))
            for _, text in rows
        )
    )


def test_empty_table_returns_no_rows(spark):
    assert_equals_brute_force(spark, [], 400)


def test_query_reports_passages_over_fifty_words_below_byte_threshold(spark, tmp_path):
    # Synthetic data: shared passages of 51 short words, 50 short words, and a single 400-byte word.
    over_limit = " ".join(f"é{i}" for i in range(51))
    at_limit = " ".join(f"b{i}" for i in range(50))
    long_word = "xy" * 200
    texts = [
        f"one {over_limit} two {over_limit}",
        over_limit.replace(" ", "\n"),
        f"six {at_limit}",
        f"{at_limit} four",
        long_word,
        f"({long_word})",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    passage_bytes = len(over_limit.encode())
    assert collect_sorted_rows(queries.repeated_passages(spark, str(tmp_path))) == [
        (
            0,
            2 * passage_bytes + 9,
            0,
            0,
            brute_force.sha256(texts[0]),
            2 * passage_bytes,
            2,
        ),
        (1, passage_bytes, 0, 0, brute_force.sha256(texts[1]), passage_bytes, 1),
        (2, len(at_limit) + 4, 0, 0, brute_force.sha256(texts[2]), 0, 0),
        (3, len(at_limit) + 5, 0, 0, brute_force.sha256(texts[3]), 0, 0),
        (4, 400, 400, 1, brute_force.sha256(""), 0, 0),
        (5, 402, 400, 1, brute_force.sha256("()"), 0, 0),
        (6, 0, 0, 0, brute_force.sha256(""), 0, 0),
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    rows = read_rows(sample_data, "documents")
    reference = brute_force.remove_repeated_spans([row["text"] for row in rows], 400)
    passages = brute_force.find_repeated_passages([row["text"] for row in rows], 51)
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_data)) == sorted(
        (
            row["doc_id"],
            n_bytes := len(row["text"].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        + (sum(stop - start for start, stop in passage_spans), len(passage_spans))
        for row, (kept_bytes, spans), passage_spans in zip(rows, reference, passages)
    )
