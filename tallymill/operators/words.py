"""Tokenize text into one row per word. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import (
    ASCII_LETTERS,
    find_tokens,
    keep_letters,
    lower_ascii,
    lower_unicode,
)

MIN_WORD_LENGTH = 5


def _explode_words(df: DataFrame, text_col: str, tokens: Column) -> DataFrame:
    return df.withColumn("word", F.explode(tokens)).drop(text_col)


def tokenize(
    df: DataFrame, text_col: str = "line", *, keep_leading_empty: bool = False
) -> DataFrame:
    """Explode `text_col` into one row per unmodified token, in the `word` column. Other columns are preserved.

    With `keep_leading_empty`, an indented line also yields one empty token, matching tools that
    split without trimming.
    """
    tokens = find_tokens(text_col)
    if keep_leading_empty:
        tokens = F.when(
            F.col(text_col).rlike(r"\A\s++\S"), F.array_prepend(tokens, "")
        ).otherwise(tokens)
    return _explode_words(df, text_col, tokens)


def extract_words(
    df: DataFrame,
    text_col: str = "line",
    *,
    min_length: int = MIN_WORD_LENGTH,
    letters: str = ASCII_LETTERS,
) -> DataFrame:
    """Return one row per token with at least `min_length` characters after filtering to `letters` and lowercasing."""
    cleaned = keep_letters(text_col, letters)
    if letters == ASCII_LETTERS:
        return _explode_words(
            df, text_col, find_tokens(cleaned, min_length)
        ).withColumn("word", lower_ascii("word"))
    # Lowercasing can lengthen a non-ASCII word, so it must happen before the length filter.
    return _explode_words(df, text_col, find_tokens(lower_unicode(cleaned), min_length))
