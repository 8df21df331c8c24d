"""A persisted inverted index that maps each normalized word to the files and lines containing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ordering import with_lag_lead
from tallymill.operators.words import extract_words
from tallymill.plans.text.counts import CORPUS_TABLE
from tallymill.sources.lines import read_lines
from tallymill.storage.store import Store

INDEX_TABLE = "word_index"


def build_word_index(
    spark: SparkSession, source: str, store_path: str | None = None
) -> DataFrame:
    """Store the occurrence count and 1-based line numbers per normalized word and file, excluding short words."""
    lines = with_lag_lead(
        read_lines(spark, source, CORPUS_TABLE, numbered=True),
        "file_name",
        ["record_no"],
        F.lit(0),
    )
    postings = (
        extract_words(lines.select("file_name", "number", "line"))
        .groupBy("word", "file_name", "number")
        .count()
    )
    line_numbers = F.array_join(
        F.sort_array(F.collect_list("number")).cast("array<string>"), ","
    )
    index = postings.groupBy("word", "file_name").agg(
        F.sum("count").alias("count"), line_numbers.alias("line_numbers")
    )
    store = Store(spark, store_path)
    store.commit(store.replace(INDEX_TABLE, index, partition=F.substring("word", 1, 1)))
    return store.read(INDEX_TABLE)


def look_up_word(spark: SparkSession, store_path: str, *, word: str) -> DataFrame:
    """Look up a word's files and line numbers in a stored index, reading only the partition for its first letter."""
    word = word.lower()
    return (
        Store(spark, store_path)
        .read(INDEX_TABLE, [word[:1]])
        .filter(F.col("word") == word)
    )
