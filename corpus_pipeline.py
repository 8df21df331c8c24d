"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the data
directory. Every stage except the last returns exactly the columns of `documents`. Null text is treated as empty, rows
with null ids and duplicate rows are processed as regular documents, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.columns import WHITE_SPACE
from tallymill.llm.exact_dedup import exact_duplicates
from tallymill.llm.findings import deduplicate_documents
from tallymill.llm.packing import pack_documents
from tallymill.llm.quality import QUALITY_THRESHOLD, fit_quality, score_quality
from tallymill.llm.queries import training_labels
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.simhash import near_duplicates
from tallymill.llm.tables import read_corpus
from tallymill.storage.scratch import materialize_step

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those rejected by a quality classifier trained on the labels in `sf_dir`."""
    model = fit_quality(docs, training_labels(spark, sf_dir))
    return (
        score_quality(docs, model, keep=COLUMNS)
        .filter(F.col("score") >= QUALITY_THRESHOLD)
        .select(*COLUMNS)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the longest text, breaking ties by smallest id."""
    return deduplicate_documents(docs.select(*COLUMNS), exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return deduplicate_documents(
        docs.select(*COLUMNS), partial(near_duplicates, shingle_words=3, max_distance=2)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 400-byte substrings and all repeated passages longer than 50 words.

    Recomputes `n_chars` and drops documents that the removal leaves empty or whitespace-only.
    """
    deduped_df = remove_repeats(docs, words=51, keep=("doc_id", "lang", "source"))
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into training sequences, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
