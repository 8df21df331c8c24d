"""Exact word counts and rankings.

A *token* is raw text delimited by ASCII whitespace. A *word* is a token normalized by removing non-letters and
lowercasing; by default only A-Z count as letters, so `l'Étoile` becomes `ltoile`.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import ASCII_LETTERS, UNICODE_LETTERS
from tallymill.operators.joins import join_dimension
from tallymill.operators.ordering import with_row_number
from tallymill.operators.ranking import top_n, top_n_per_group
from tallymill.operators.words import MIN_WORD_LENGTH, tokenize, extract_words
from tallymill.sinks.text import write_tsv
from tallymill.sources.lines import read_lines
from tallymill.storage.scratch import materialize

CORPUS_TABLE = "corpus_lines"
MIN_WORD_COUNT = 10


def read_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Read the lines of a text corpus, each with its `file_name`."""
    return read_lines(spark, source, CORPUS_TABLE)


def frequency_sort_order() -> list[Column]:
    """Return sort columns for descending count, with ties broken by word in byte order."""
    return [F.desc("count"), F.asc("word")]


def word_count(
    spark: SparkSession,
    source: str,
    *,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = MIN_WORD_COUNT,
    letters: str = ASCII_LETTERS,
) -> DataFrame:
    """Count the normalized words in a corpus, keeping those that meet `min_length` and `min_count`."""
    words = extract_words(
        read_corpus(spark, source), min_length=min_length, letters=letters
    )
    return words.groupBy("word").count().filter(F.col("count") >= min_count)


def word_count_unicode(
    spark: SparkSession,
    source: str,
    *,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = MIN_WORD_COUNT,
) -> DataFrame:
    """Count normalized words, keeping accented and non-Latin letters.

    Unicode normalization is not applied: a precomposed `é` is kept, while a combining accent is removed.
    """
    return word_count(
        spark,
        source,
        min_length=min_length,
        min_count=min_count,
        letters=UNICODE_LETTERS,
    )


def word_count_raw(
    spark: SparkSession, source: str, *, keep_leading_empty: bool = False
) -> DataFrame:
    """Count raw tokens, so `Sun`, `sun` and `sun,` are counted separately.

    With `keep_leading_empty`, each indented line also contributes an empty token.
    """
    return (
        tokenize(read_corpus(spark, source), keep_leading_empty=keep_leading_empty)
        .groupBy("word")
        .count()
    )


def top_k_words(
    spark: SparkSession, source: str, *, k: int = 10, keep_leading_empty: bool = False
) -> DataFrame:
    """Rank the `k` most frequent tokens. A `k` below 1 is clamped to 1 with a warning."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise TypeError(f"k must be an integer, not {k!r}")
    if k < 1:
        warnings.warn(f"k must be at least 1; using 1 instead of {k}", stacklevel=2)
    token_counts = word_count_raw(spark, source, keep_leading_empty=keep_leading_empty)
    return top_n(token_counts, frequency_sort_order(), max(k, 1))


def words_by_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Assign row numbers to all distinct tokens in descending order of frequency."""
    return with_row_number(word_count_raw(spark, source), frequency_sort_order())


def top_words_per_file(spark: SparkSession, source: str, *, n: int = 10) -> DataFrame:
    """Rank each file's most frequent normalized words, with each word's document frequency."""
    word_counts = materialize(
        extract_words(read_corpus(spark, source)).groupBy("file_name", "word").count()
    )
    doc_frequencies = word_counts.groupBy("word").agg(
        F.count("*").alias("files_with_word")
    )
    top_words = top_n_per_group(word_counts, ["file_name"], frequency_sort_order(), n)
    return join_dimension(top_words, doc_frequencies, "word", costly=True).select(
        *top_words.columns, "files_with_word"
    )


def write_word_count(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = MIN_WORD_COUNT,
    letters: str = ASCII_LETTERS,
) -> None:
    """Write the normalized words that meet both thresholds as `word<TAB>count`, sorted by word in byte order."""
    word_counts = word_count(
        spark, source, min_length=min_length, min_count=min_count, letters=letters
    )
    write_tsv(word_counts.orderBy("word"), target)


def write_word_count_raw(spark: SparkSession, source: str, target: str) -> None:
    """Write every token as `word<TAB>count`, sorted by word in byte order."""
    write_tsv(word_count_raw(spark, source).orderBy("word"), target)


def write_top_k_words(
    spark: SparkSession, source: str, target: str, *, k: int = 10
) -> None:
    """Write the `k` most frequent tokens as `word<TAB>count`, most frequent first."""
    write_tsv(top_k_words(spark, source, k=k).orderBy("rank"), target, "word", "count")


def write_words_by_frequency(spark: SparkSession, source: str, target: str) -> None:
    """Write every token as `word<TAB>count`, most frequent first."""
    write_tsv(word_count_raw(spark, source).orderBy(*frequency_sort_order()), target)
