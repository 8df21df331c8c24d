"""Detect toxic passages as maximal-scoring segments of token log-odds, and use them to score documents.

1. A lexicon maps each token to its log-odds of coming from a toxic document, under a Dirichlet prior.
2. A linear scan finds all maximal-scoring segments of a text.
3. An extreme-value distribution, fitted to segments of non-toxic documents, gives each segment's surprisal for the
   text's length. A long text is thus not flagged for a few borderline words, nor does it dilute a toxic passage.
4. The surprisals of the significant passages are summed, and logistic calibration maps the sum to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import splitmix64
from tallymill.llm.batches import Columns, map_rows, rows_to_columns
from tallymill.llm.columns import ID_COLUMNS, text_bytes
from tallymill.llm.lexicon import MIN_LOG_ODDS, Lexicon, learn_lexicon
from tallymill.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    find_maximal_segments,
)
from tallymill.llm.tokens import Tokens
from tallymill.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from tallymill.storage.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.5
_SURPRISAL_THRESHOLD = -math.log(0.01)
_SHINGLE_TOKENS, _SIGNATURES = 5, 3


class ToxicityModel(NamedTuple):
    """A size-bounded lexicon, the null distribution of segment scores (`law`), and calibration weights (`curve`)."""

    lexicon: Broadcast[Lexicon]
    law: ExtremeValueDistribution
    curve: np.ndarray


def _minhash_signatures(texts: pa.Array) -> Columns:
    """Compute MinHash signatures of each text's token shingles. Near-duplicates almost always share at least one."""
    tokens = Tokens(texts.to_pylist())
    multipliers = splitmix64(
        np.arange(1, _SHINGLE_TOKENS + _SIGNATURES + 1, dtype=np.uint64)
    ) | np.uint64(1)
    signatures = []
    for hashes in np.split(tokens.hashes, tokens.bounds[1:-1]):
        shingles = np.convolve(
            np.append(hashes, np.uint64(1)), multipliers[:_SHINGLE_TOKENS], "valid"
        )
        signatures.append(
            np.outer(multipliers[_SHINGLE_TOKENS:], shingles).min(axis=1).view(np.int64)
        )
    return [signatures]


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label. Otherwise every word of a heavily duplicated toxic text looks toxic."""
    signatures_df = map_rows(
        sample_df,
        ["doc_id", "label"],
        _minhash_signatures,
        "signatures array<bigint>",
        text_bytes(),
    )
    buckets = signatures_df.select(
        "doc_id", "label", F.posexplode("signatures")
    ).groupBy("label", "pos", "col")
    min_id_counts_df = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    canonical_ids_df = materialize(
        min_id_counts_df.filter(F.col("count") == _SIGNATURES).select("doc_id")
    )
    # Safe to broadcast: the number of ids is bounded by the sample size.
    return sample_df.join(F.broadcast(canonical_ids_df), "doc_id", "left_semi")


def _find_segments_per_text(
    tokens: Tokens, scores: np.ndarray
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield the token count and maximal-scoring segments of each text."""
    return (
        (len(text_scores), find_maximal_segments(text_scores))
        for text_scores in np.split(scores, tokens.bounds[1:-1])
    )


def _calibration_features(surprisals: Sequence[float]) -> tuple[float, float]:
    """Return an intercept term and log1p of the sum of significant surprisals, or of the maximum if there are none."""
    total = sum(
        surprisal for surprisal in surprisals if surprisal >= _SURPRISAL_THRESHOLD
    )
    return 1.0, math.log1p(total or max(surprisals, default=0.0))


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    *,
    label: str = "toxic",
    max_labelled: int = 100_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model with at most `max_terms` lexicon entries on at most `max_labelled` documents `(doc_id, text)`.

    `labels_df` has `doc_id` and a 0 or 1 in `label`; see `sample_labelled_documents` for how invalid and duplicate
    rows are handled. Calibration uses leave-one-out log-odds for each document. If fewer than two classes remain,
    every text scores the smoothed fraction of toxic labels, which is 0.5 when there are no labels.
    """
    with scratch_scope():
        sample_df = _drop_near_duplicates(
            sample_labelled_documents(documents_df, labels_df, label, max_labelled)
        )
        lexicon = documents_df.sparkSession.sparkContext.broadcast(
            learn_lexicon(sample_df, max_terms)
        )

        def score_leave_one_out(texts: pa.Array, batch_labels: pa.Array) -> Columns:
            tokens = Tokens(texts.to_pylist())
            text_segments = _find_segments_per_text(
                tokens,
                lexicon.value.log_odds(tokens, leave_out=batch_labels.to_numpy()),
            )
            return rows_to_columns(
                (num_tokens, [segment.score for segment in segments])
                for num_tokens, segments in text_segments
            )

        schema = "size bigint, scores array<double>"
        scored_df = map_rows(
            sample_df,
            ["doc_id", "label"],
            score_leave_one_out,
            schema,
            text_bytes(),
            F.col("label"),
        )
        rows = scored_df.toArrow().sort_by("doc_id").to_pylist()

    non_toxic_rows = [row for row in rows if not row["label"]]
    non_toxic_scores = [score for row in non_toxic_rows for score in row["scores"]]
    distribution = ExtremeValueDistribution.fit(
        non_toxic_scores, sum(row["size"] for row in non_toxic_rows), MIN_LOG_ODDS
    )
    features = [
        _calibration_features(
            [distribution.surprise(score, row["size"]) for score in row["scores"]]
        )
        for row in rows
    ]
    calibration_weights = fit_logistic(
        np.reshape(features, (-1, 2)), np.array([row["label"] for row in rows])
    )
    return ToxicityModel(lexicon, distribution, calibration_weights)


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, *, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the `keep` columns, `score` (the probability that the whole `text` is toxic) and significant `passages`.

    A passage has byte offsets `start` and `stop`, its `log_odds`, and a `p_value` of at most 0.01. A null, empty or
    blank text scores the same as any text without toxic tokens. Identical texts get the same score regardless of id.
    Columns not in `keep` are dropped, and empty input returns no rows. Requires no shuffle.
    """

    def score_batch(texts: pa.Array) -> Columns:
        tokens = Tokens(texts.to_pylist())
        features, passages = [], []
        for offset, (num_tokens, segments) in zip(
            tokens.bounds,
            _find_segments_per_text(tokens, model.lexicon.value.log_odds(tokens)),
        ):
            surprisals = [
                model.law.surprise(segment.score, num_tokens) for segment in segments
            ]
            features.append(_calibration_features(surprisals))
            passages.append(
                [
                    (
                        *tokens.byte_range(offset + first, offset + last),
                        score,
                        math.exp(-surprisal),
                    )
                    for (first, last, score), surprisal in zip(segments, surprisals)
                    if surprisal >= _SURPRISAL_THRESHOLD
                ]
            )
        return sigmoid((np.array(features) * model.curve).sum(axis=1)), passages

    schema = "score double, passages array<struct<start: int, stop: int, log_odds: double, p_value: double>>"
    return map_rows(documents_df, keep, score_batch, schema, text_bytes())
