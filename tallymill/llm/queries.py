"""Queries that run the corpus operators with production settings over the full tables in a data directory.

Where an operator returns full texts or token lists, its query returns digests instead so that runs can be compared.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import bpe, chat, quality, toxicity
from tallymill.llm.exact_dedup import exact_duplicates
from tallymill.llm.host_rules import apply_host_rules
from tallymill.llm.main_text import extract_main_text
from tallymill.llm.packing import pack_documents
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.simhash import near_duplicates
from tallymill.llm.tables import read_corpus
from tallymill.llm.training import is_held_out


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split, excluding held-out documents."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def _to_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and summarize the removed and retained content per document.

    Repeated passages of over 50 words are often shorter than 400 bytes, in which case they are retained.
    `n_passage_bytes` and `n_passages` count the input bytes they cover and their maximal runs, removed or not.
    """
    passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return remove_repeats(
        read_corpus(spark, data_dir), words=51, cut_words=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        F.size("passages").cast("bigint").alias("n_passages"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the group's canonical document."""
    return exact_duplicates(read_corpus(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text.

    The tokenizer defaults to `word_bpe_49k.json` in the local directory set by `TOKENIZER_DIR`.
    """
    path = (
        tokenizer_path
        or f"file://{Path(os.environ['TOKENIZER_DIR'], 'word_bpe_49k.json').resolve()}"
    )
    tokenizer = bpe.load_tokenizer(spark, path)
    encoded = bpe.encode(read_corpus(spark, data_dir), tokenizer).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.concat_ws(" ", F.col("ids").cast("array<string>")), 256
            ),
        }
    )
    columns = ["doc_id", "n_tokens", "ids_sha256"]
    return bpe.decode(encoded, tokenizer, keep=columns).select(
        *columns, F.sha2("text", 256).alias("decoded_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, from a model trained without the held-out labels."""
    documents = read_corpus(spark, data_dir)
    model = quality.fit_quality(documents, training_labels(spark, data_dir))
    return _to_predictions(
        quality.score_quality(documents, model), quality.QUALITY_THRESHOLD
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read_corpus(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, from a model trained without held-out labels."""
    documents = read_corpus(spark, data_dir)
    model = toxicity.fit_toxicity(documents, training_labels(spark, data_dir))
    return _to_predictions(
        toxicity.score_toxicity(documents, model),
        toxicity.TOXICITY_THRESHOLD,
        "passages",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-word sequences and return the placement of each piece."""
    return pack_documents(read_corpus(spark, data_dir))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant turn."""
    return chat.expand_examples(read_corpus(spark, data_dir, "conversations"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and verdict, using its source as the host."""
    return apply_host_rules(read_corpus(spark, data_dir))


QUERIES = {
    query.__name__: query
    for query in (
        page_texts,
        rule_verdicts,
        quality_scores,
        toxicity_scores,
        exact_copies,
        near_copies,
        repeated_passages,
        token_digests,
        packed_sequences,
        chat_examples,
    )
}
