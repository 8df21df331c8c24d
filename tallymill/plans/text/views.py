"""Intermediate stages of the word counts, exposed as standalone queries for debugging or reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import normalize
from tallymill.operators.ordering import with_row_number
from tallymill.operators.ranking import top_n
from tallymill.operators.words import MIN_WORD_LENGTH, tokenize, extract_words
from tallymill.plans.text import counts
from tallymill.sinks.text import read_tsv_lines
from tallymill.storage.scratch import new_scratch_path


def corpus_tokens(
    spark: SparkSession, source: str, *, keep_leading_empty: bool = False
) -> DataFrame:
    """Return every token in the corpus with its file name."""
    tokens = tokenize(
        counts.read_corpus(spark, source), keep_leading_empty=keep_leading_empty
    )
    return tokens.select("file_name", "word")


def cleaned_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct token with its normalized form and occurrence count."""
    token_counts = counts.word_count_raw(spark, source)
    return token_counts.select(
        F.col("word").alias("token"), normalize("word").alias("word"), "count"
    )


def long_words(
    spark: SparkSession, source: str, *, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return every word that meets `min_length` after normalization, with its file name."""
    return extract_words(
        counts.read_corpus(spark, source), min_length=min_length
    ).select("file_name", "word")


def vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Count all normalized words, regardless of length or frequency."""
    return counts.word_count(spark, source, min_length=1, min_count=1)


def common_tokens(
    spark: SparkSession, source: str, *, min_count: int = counts.MIN_WORD_COUNT
) -> DataFrame:
    """Count raw tokens and keep those that occur at least `min_count` times."""
    return counts.word_count_raw(spark, source).filter(F.col("count") >= min_count)


def top_long_words(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """Rank the most frequent long words, leaving out the short stop words that dominate the token ranking."""
    return top_n(
        counts.word_count(spark, source, min_count=1), counts.frequency_sort_order(), k
    )


def tokens_in_byte_order(spark: SparkSession, source: str) -> DataFrame:
    """Assign row numbers to distinct tokens in byte order, as in the text output: digits first, accents last."""
    return with_row_number(counts.word_count_raw(spark, source), ["word"])


def word_count_output(spark: SparkSession, source: str) -> DataFrame:
    """Preview the word count's text output by writing it to a scratch directory and reading the lines back."""
    target = new_scratch_path(spark)
    counts.write_word_count(spark, source, target)
    return read_tsv_lines(spark, target)
