"""End-to-end tests for the word count jobs, from input text files to output files."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tallymill.plans.text import counts, index, views
from tests.tables import (
    get_max_partition_share,
    make_line_rows,
    collect_sorted_rows,
    write_text_files,
    write_tables,
    read_output_lines,
)


@pytest.fixture
def corpus(tmp_path):
    return lambda *lines: write_text_files(
        tmp_path / "in", {f"{i}.txt": [line] for i, line in enumerate(lines)}
    )


def test_words_are_normalized_before_length_and_count_filters(spark, corpus, tmp_path):
    source = corpus(
        "Planet, " * 6, "planet\t" * 4, "comets " * 9, "moon! " * 12, "étoiles " * 10
    )
    counts.write_word_count(spark, source, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["planet\t10", "toiles\t10"]
    assert collect_sorted_rows(counts.word_count_unicode(spark, source)) == [
        ("planet", 10),
        ("étoiles", 10),
    ]


def test_lowercasing_ignores_jvm_default_locale(spark, corpus, request):
    locale = spark._jvm.java.util.Locale
    request.addfinalizer(partial(locale.setDefault, locale.getDefault()))
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    counts_df = counts.word_count_unicode(spark, corpus("ÉTOILE ΚΟΣΜΟΣ"), min_count=1)
    assert collect_sorted_rows(counts_df) == [("étoile", 1), ("κοσμος", 1)]


def test_raw_tokens_are_written_in_byte_order(large_spark, corpus, tmp_path):
    counts.write_word_count_raw(
        large_spark, corpus("é sun, Sun 🎬", " Ａ sun 25 149 a\xa0b"), tmp_path / "out"
    )
    expected_words = ["149", "25", "Sun", "a\xa0b", "sun", "sun,", "é", "Ａ", "🎬"]
    assert read_output_lines(tmp_path / "out") == [
        f"{word}\t1" for word in expected_words
    ]


def test_frequency_order_is_preserved_across_output_files(
    large_spark, corpus, tmp_path
):
    source = corpus(" ".join(f"w{i:02d} " * (i // 2 + 1) for i in range(40)))
    counts.write_words_by_frequency(large_spark, source, tmp_path / "out")
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    ranked_rows = collect_sorted_rows(counts.words_by_frequency(large_spark, source))
    assert ranked_rows[:3] == [(1, "w38", 20), (2, "w39", 20), (3, "w36", 19)]
    assert read_output_lines(tmp_path / "out") == [
        f"{word}\t{count}" for _, word, count in ranked_rows
    ]


def test_top_k_breaks_ties_by_word(spark, corpus, tmp_path):
    counts.write_top_k_words(spark, corpus("c b a b c d"), tmp_path / "out", k=3)
    assert read_output_lines(tmp_path / "out") == ["b\t2", "c\t2", "a\t1"]


def test_top_k_clamps_k_below_one_and_rejects_non_integers(spark, corpus):
    source = corpus("c b a b c d")
    with pytest.warns(UserWarning, match="at least 1"):
        assert collect_sorted_rows(counts.top_k_words(spark, source, k=0)) == [
            (1, "b", 2)
        ]
    with pytest.raises(TypeError):
        counts.top_k_words(spark, source, k=2.5)


def test_leading_whitespace_yields_empty_token_only_when_enabled(spark, corpus):
    source = corpus("  a", "", "   ", "a ")
    assert collect_sorted_rows(views.corpus_tokens(spark, source), "word") == [
        ("a",),
        ("a",),
    ]
    assert collect_sorted_rows(
        views.corpus_tokens(spark, source, keep_leading_empty=True), "word"
    ) == [("",), ("a",), ("a",)]
    assert collect_sorted_rows(
        counts.top_k_words(spark, source, keep_leading_empty=True)
    ) == [(1, "a", 2), (2, "", 1)]


def test_existing_output_is_not_overwritten(spark, corpus, tmp_path):
    counts.write_word_count_raw(spark, corpus("first"), tmp_path / "out")
    with pytest.raises(AnalysisException, match="already exists"):
        counts.write_word_count_raw(spark, corpus("second"), tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["first\t1"]


@pytest.mark.parametrize("k", [2, 10_001])
def test_rank_column_is_int_for_any_k(spark, corpus, k):
    ranked_df = counts.top_k_words(spark, corpus("b a b"), k=k)
    assert ranked_df.dtypes[0] == ("rank", "int") and collect_sorted_rows(
        ranked_df
    ) == [(1, "b", 2), (2, "a", 1)]


def test_top_word_shared_by_all_files_does_not_skew_partitions(large_spark, tmp_path):
    large_spark.conf.set("spark.sql.shuffle.partitions", "16")
    data_dir = write_tables(
        tmp_path,
        corpus_lines=make_line_rows({f"{i}.txt": ["planet"] for i in range(3000)}),
    )
    assert (
        get_max_partition_share(counts.top_words_per_file(large_spark, data_dir)) < 0.25
    )


def test_word_lookup_prunes_index_partitions(spark, tmp_path):
    files = {
        "a.txt": ["", "Planet, planet!", *["comet"] * 8, "PLANET"],
        "b.txt": ["planet"],
    }
    index.build_word_index(
        spark, write_text_files(tmp_path / "in", files), tmp_path / "store"
    )
    postings_df = index.look_up_word(spark, tmp_path / "store", word="Planet")
    assert collect_sorted_rows(postings_df) == [
        ("planet", "a.txt", 3, "2,11"),
        ("planet", "b.txt", 1, "1"),
    ]
    assert all("=p/" in path for path in postings_df.inputFiles())
