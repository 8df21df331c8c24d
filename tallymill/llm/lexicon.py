"""Token log-odds between toxic and clean documents, with a Dirichlet prior (based on Monroe et al., 2008).

A *term* is either a whole token or its stem, so inflections of a word share evidence and unseen forms are still
recognized. Within a document, a term is counted once per distinct token that yields it. Repeating a word therefore
has no effect, while a few documents that use many forms of a word are enough to learn its stem.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import Columns, map_batches, slices
from tallymill.llm.tokens import Tokens
from tallymill.storage.scratch import materialize

_STEM_BYTES = (4, 5, 6, 8)
# Prior pseudocount per term, split between the classes in proportion to their sizes.
_PRIOR_COUNT = 2.0
# A term is flagged if its association with toxic documents is both significant (log-likelihood ratio) and strong.
_MIN_SUPPORT, MIN_LOG_ODDS = 7.0, 2.2
_PREFILTER_MASK = (1 << 20) - 1


class Lexicon(NamedTuple):
    """Sorted term hashes, their per-class counts, the toxic `share` of all counts, and the background log-odds."""

    terms: np.ndarray
    clean: np.ndarray
    toxic: np.ndarray
    share: float
    background: float

    def log_odds(
        self, tokens: Tokens, leave_out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each token's maximum log-odds. Pass training labels as `leave_out` for leave-one-out scoring."""
        scores = np.full(len(tokens.hashes), self.background)
        for token_idx, term_idx in self._listed(tokens):
            clean = self.clean[term_idx]
            toxic = self.toxic[term_idx]
            if leave_out is not None:
                own_counts = _count_own_contributions(tokens, token_idx, term_idx)
                is_toxic = leave_out[tokens.owners[token_idx]]
                clean = clean - own_counts * (1 - is_toxic)
                toxic = toxic - own_counts * is_toxic
            scores[token_idx] = np.maximum(
                scores[token_idx], _log_odds(clean, toxic, self.share)
            )
        return scores

    def _listed(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each term type, yield the indices of tokens found in the lexicon and of the terms they match."""
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[self.terms & _PREFILTER_MASK] = True
        for token_idx, terms in _extract_terms(tokens):
            candidates = np.flatnonzero(prefilter.take(terms & _PREFILTER_MASK))
            term_idx = np.searchsorted(self.terms[:-1], terms[candidates])
            is_match = self.terms[term_idx] == terms[candidates]
            yield token_idx[candidates[is_match]], term_idx[is_match]


def _extract_terms(tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token indices and term hashes for whole tokens, then for each stem length."""
    yield np.arange(len(tokens.hashes)), tokens.hashes.view(np.int64)
    for token_idx, stems in map(tokens.stems, _STEM_BYTES):
        yield token_idx, stems.view(np.int64)


def _unique_token_mask(hashes: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return a mask that selects one occurrence of each distinct token per document."""
    mask = np.zeros(len(hashes), bool)
    mask[np.unique(hashes + doc_idx.astype(np.uint64), return_index=True)[1]] = True
    return mask


def _count_own_contributions(
    tokens: Tokens, token_idx: np.ndarray, term_idx: np.ndarray
) -> np.ndarray:
    """For each given token, return how much its own document contributed to the matching term's count."""
    doc_idx = tokens.owners[token_idx]
    _, pair_idx = np.unique(
        term_idx * len(tokens.bounds) + doc_idx, return_inverse=True
    )
    return np.bincount(pair_idx, _unique_token_mask(tokens.hashes[token_idx], doc_idx))[
        pair_idx
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """For each batch slice, yield every term's clean count, toxic count and maximum count in one clean document."""
    for batch in slices(batches, "text"):
        tokens = Tokens(batch["text"].to_pylist())
        token_idx, terms = map(np.concatenate, zip(*_extract_terms(tokens)))
        unique_mask = _unique_token_mask(tokens.hashes, tokens.owners)[token_idx]
        distinct_terms, term_idx = np.unique(terms[unique_mask], return_inverse=True)
        pair_keys, pair_counts = np.unique(
            term_idx * len(batch) + tokens.owners[token_idx[unique_mask]],
            return_counts=True,
        )
        term_idx, doc_idx = np.divmod(pair_keys, len(batch))
        toxic = pair_counts * batch["label"].to_numpy()[doc_idx]
        clean = pair_counts - toxic
        group_starts = np.flatnonzero(np.diff(term_idx, prepend=-1))
        totals = np.add.reduceat(clean, group_starts), np.add.reduceat(
            toxic, group_starts
        )
        yield distinct_terms, *totals, np.maximum.reduceat(clean, group_starts)


def _log_odds(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Return the posterior log-odds for flagged terms and negative infinity for all others."""
    log_odds = np.log(toxic / share + _PRIOR_COUNT) - np.log(
        clean / (1 - share) + _PRIOR_COUNT
    )
    total = np.maximum(clean + toxic, 1)
    observed_and_expected = (toxic, total * share), (clean, total * (1 - share))
    support = sum(
        count * np.log(np.maximum(count, 1) / expected)
        for count, expected in observed_and_expected
    )
    return np.where(
        (support >= _MIN_SUPPORT) & (log_odds >= MIN_LOG_ODDS), log_odds, -np.inf
    )


def learn_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    """Learn up to `max_terms` terms most significantly associated with label 1 from `(label, text)` rows."""
    schema = "term bigint, clean bigint, toxic bigint, most bigint"
    partial_counts = map_batches(sample.select("label", "text"), _count_terms, schema)
    sum_exprs = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    counts = materialize(
        partial_counts.groupBy("term").agg(*sum_exprs, F.max("most").alias("most"))
    )
    total_clean, total_toxic = counts.agg(*sum_exprs).first()
    if not (total_clean and total_toxic):
        return Lexicon(*np.zeros((3, 0), np.int64), share=0.5, background=-1.0)

    share = total_toxic / (total_clean + total_toxic)
    expected = (F.col("clean") + F.col("toxic")) * share
    residual = (F.col("toxic") - expected) / F.sqrt(expected)
    top_terms = (
        counts.filter((F.col("toxic") > 1) & (residual > 0))
        .orderBy(residual.desc(), "term")
        .limit(max_terms)
    )
    terms, clean, toxic, max_clean = (
        column.to_numpy() for column in top_terms.toArrow().sort_by("term").columns
    )

    is_flagged = _log_odds(clean, toxic, share) > 0
    toxic_share = toxic[is_flagged].sum() / (total_toxic + 1)
    clean_share = clean[is_flagged].sum() / (total_clean + 1)
    background = math.log1p(-toxic_share) - math.log1p(-clean_share)
    # Leave-one-out calibration also needs the terms that are flagged only once a clean document is excluded.
    keep_mask = _log_odds(clean - max_clean, toxic, share) > 0
    return Lexicon(
        terms[keep_mask], clean[keep_mask], toxic[keep_mask], share, background
    )
