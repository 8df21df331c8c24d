"""Word vectors by random indexing (Kanerva et al., 2000), pooled per document.

Every token has a sparse random *index vector* derived from its hash. A token's *context vector* is the sum of the
index vectors of its neighbours throughout the corpus. Tokens are hashed into a fixed number of buckets, so the
embedding table does not grow with the corpus: frequent tokens dominate their buckets, and rare ones share theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import splitmix64
from tallymill.llm.batches import Columns, map_batches, slices
from tallymill.llm.columns import text_bytes
from tallymill.llm.tokens import Tokens

NUM_BUCKETS = 1 << 15
EMBEDDING_DIM = 64
_SIGNS = (1, -1, 1, -1)
# Reserved bucket for a word that repeats the previous word. Without it, pooling could not detect such repetition.
_REPEAT_BUCKET = 0
_TOKEN_BATCH_SIZE = 1 << 14


def _index_vector_positions() -> np.ndarray:
    """Return the position of each of `_SIGNS` in each bucket's index vector, one per quarter of the vector."""
    block_size = EMBEDDING_DIM // len(_SIGNS)
    offsets = splitmix64(
        np.arange(1, len(_SIGNS) * NUM_BUCKETS + 1, dtype=np.uint64)
    ) % np.uint64(block_size)
    return (
        offsets.astype(np.int32).reshape(len(_SIGNS), NUM_BUCKETS)
        + np.arange(0, EMBEDDING_DIM, block_size, np.int32)[:, None]
    )


def _token_buckets(tokens: Tokens) -> np.ndarray:
    buckets = (tokens.hashes % np.uint64(NUM_BUCKETS - 1)).view(np.int64) + 1
    word_indices = np.flatnonzero(tokens.is_word)
    is_repeat = (np.diff(tokens.hashes[word_indices]) == 0) & (
        np.diff(tokens.owners[word_indices]) == 0
    )
    buckets[word_indices[1:][is_repeat]] = _REPEAT_BUCKET
    return buckets


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum the context vectors of one partition. A left neighbour's index vector is reversed to encode word order."""
    sums = np.zeros(NUM_BUCKETS * EMBEDDING_DIM, np.int64)
    positions_by_sign = _index_vector_positions()
    for batch in slices(batches, "text"):
        tokens = Tokens(batch["text"].to_pylist())
        buckets = _token_buckets(tokens)
        is_same_text = tokens.owners[1:] == tokens.owners[:-1]
        left = buckets[:-1][is_same_text]
        right = buckets[1:][is_same_text]
        left_starts = left * EMBEDDING_DIM
        right_ends = (right + 1) * EMBEDDING_DIM - 1
        for sign, positions in zip(_SIGNS, positions_by_sign):
            np.add.at(sums, left_starts + positions.take(right), sign)
            np.add.at(sums, right_ends - positions.take(left), sign)
    context_vectors = sums.reshape(NUM_BUCKETS, EMBEDDING_DIM)
    nonzero_buckets = np.flatnonzero(context_vectors.any(axis=1))
    yield nonzero_buckets, *np.ascontiguousarray(context_vectors[nonzero_buckets].T)


def learn_word_vectors(documents_df: DataFrame) -> np.ndarray:
    """Learn a `NUM_BUCKETS` by `EMBEDDING_DIM` table from `text`. Each row sums its unit index and context vectors."""
    dim_cols = [f"d{dim}" for dim in range(EMBEDDING_DIM)]
    schema = ", ".join(f"{name} bigint" for name in ["row", *dim_cols])
    partial_sums_df = map_batches(
        documents_df.select(text_bytes().alias("text")), _sum_context_vectors, schema
    )
    totals = (
        partial_sums_df.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in dim_cols))
        .toArrow()
    )

    vectors = np.zeros((NUM_BUCKETS, EMBEDDING_DIM))
    vectors[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for sign, positions in zip(_SIGNS, _index_vector_positions()):
        vectors[np.arange(NUM_BUCKETS), positions] += sign / np.sqrt(len(_SIGNS))
    return vectors.astype(np.float32)


def mean_pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the mean token vector of each text, or a zero vector for a text with no tokens."""
    tokens = Tokens(texts.to_pylist())
    pooled = np.zeros((len(texts), EMBEDDING_DIM))
    for text_vector, buckets in zip(
        pooled, np.split(_token_buckets(tokens), tokens.bounds[1:-1])
    ):
        for start in range(0, len(buckets), _TOKEN_BATCH_SIZE):
            text_vector += vectors.take(
                buckets[start : start + _TOKEN_BATCH_SIZE], axis=0
            ).sum(axis=0) / len(buckets)
    return pooled
