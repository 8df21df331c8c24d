"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores `before` and `after` it.

    `lower` is the index of the nearest earlier candidate with a smaller `before`, or -1 if there is none.
    """

    first: int
    last: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those to its left and right. The scan takes linear time
    and visits only positive scores, since no others can start or end a segment.
    """
    positions = np.flatnonzero(scores > 0)
    prefix_sums = np.cumsum(scores)[positions]
    candidates: list[_Candidate] = []
    for last, sum_before, sum_after in zip(
        positions.tolist(),
        (prefix_sums - scores[positions]).tolist(),
        prefix_sums.tolist(),
    ):
        first, lower_idx = last, len(candidates) - 1
        while lower_idx >= 0 and candidates[lower_idx].before >= sum_before:
            lower_idx = candidates[lower_idx].lower
        while lower_idx >= 0 and candidates[lower_idx].after < sum_after:
            merged = candidates[lower_idx]
            del candidates[lower_idx:]
            first = merged.first
            sum_before = merged.before
            lower_idx = merged.lower
        candidates.append(_Candidate(first, last, sum_before, sum_after, lower_idx))
    return [
        Segment(segment.first, segment.last, segment.after - segment.before)
        for segment in candidates
    ]


class ExtremeValueDistribution(NamedTuple):
    """Null model in which segments occur at `rate` per token, with exponentially distributed scores above `least`.

    The maximum score then follows a Gumbel distribution whose location depends on the sequence length (Karlin and
    Altschul, 1990).
    """

    rate: float
    least: float
    decay: float

    @classmethod
    def fit(
        cls, scores: Sequence[float], n_tokens: int, min_score: float = 0.0
    ) -> ExtremeValueDistribution:
        """Fit by maximum likelihood, with a pseudocount that smooths the decay toward 1, as for true log-odds."""
        count = len(scores) + 1
        return cls(
            count / (n_tokens + 1),
            min_score,
            count / (sum(scores) - min_score * len(scores) + 1),
        )

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the negative log p-value of a segment scoring at least `score` in a sequence of `n_tokens`."""
        log_expected = math.log(self.rate * n_tokens) - self.decay * (
            score - self.least
        )
        return (
            -log_expected
            if log_expected < -30
            else -math.log(-math.expm1(-math.exp(log_expected)))
        )
