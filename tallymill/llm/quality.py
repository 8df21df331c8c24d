"""A quality classifier: random-indexing word vectors, mean-pooled per document and fed to a two-layer network."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallymill.llm.batches import Columns, map_rows
from tallymill.llm.columns import ID_COLUMNS, text_bytes
from tallymill.llm.network import Network, fit_network
from tallymill.llm.training import sample_labelled_documents
from tallymill.llm.word_vectors import EMBEDDING_DIM, learn_word_vectors, mean_pool
from tallymill.storage.scratch import scratch_scope

# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


class QualityModel(NamedTuple):
    """Broadcast word vectors (always 8 MiB) and the network that classifies the mean-pooled embeddings."""

    vectors: Broadcast[np.ndarray]
    network: Network


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_labelled: int = 20_000,
) -> QualityModel:
    """Learn word vectors from all `(doc_id, text)` documents and train the network on at most `max_labelled` of them.

    `labels` has `doc_id` and a 0 or 1 in the `label` column; see `sample_labelled_documents` for edge cases. If fewer
    than two classes remain, every text scores the smoothed positive rate, which is 0.5 when there are no labels.
    """
    vectors = documents.sparkSession.sparkContext.broadcast(
        learn_word_vectors(documents)
    )

    def embed_batch(texts: pa.Array) -> Columns:
        return [list(mean_pool(vectors.value, texts))]

    with scratch_scope():
        sample = sample_labelled_documents(documents, labels, label, max_labelled)
        embeddings = map_rows(
            sample,
            ["doc_id", "label"],
            embed_batch,
            "pooled array<double>",
            text_bytes(),
        )
        examples = embeddings.toArrow().sort_by("doc_id")
    inputs = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, EMBEDDING_DIM)
    )
    return QualityModel(vectors, fit_network(inputs, examples["label"].to_numpy()))


def score_quality(
    documents: DataFrame, model: QualityModel, *, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the `keep` columns and `score`, the probability that a document is good, based only on its full `text`.

    Null, empty or blank text has no training value and scores 0. Identical texts get the same score regardless of id.
    Columns not in `keep` are dropped, and empty input returns no rows. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> Columns:
        embeddings = mean_pool(model.vectors.value, texts)
        return [
            np.where(
                embeddings.any(axis=1), model.network.probabilities(embeddings), 0.0
            ).round(12)
        ]

    return map_rows(documents, keep, score_batch, "score double", text_bytes())
