"""Quality rules for single documents, and verdicts on the hosts that they come from.

A host whose documents mostly break the rules is not to be trusted with the rest. Its raw failure rate says little
when it has few documents, so rates are shrunk towards a beta prior that is estimated from all hosts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import lower_ascii
from tallymill.llm.batches import Columns, map_rows, rows_to_columns
from tallymill.llm.columns import (
    PASSTHROUGH_COL,
    ID_COLUMNS,
    pack_passthrough,
    text_bytes,
    text_or_empty,
    unpack_passthrough,
)
from tallymill.operators.joins import join_dimension
from tallymill.storage.scratch import materialize

# Characters that are rare in prose and common in markup, tables and spam.
SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_WINDOW_WORDS = 3
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Length and repetition are the base rules; the others only affect host failure rates."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30

    def failures(self) -> dict[str, Column]:
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeats_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
        }


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, given as a mean and a strength (equivalent sample size in documents)."""

    mean: float
    strength: float


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS)))


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _compute_batch_metrics(texts: pa.Array) -> Columns:
    return rows_to_columns(map(_compute_text_metrics, texts.to_pylist()))


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without user info, port or `www.`; null if there is none."""
    host = F.regexp_extract(lower_ascii(F.trim(origin)), _HOST_PATTERN, 1)
    return F.nullif(host, F.lit(""))


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host `(documents, failures)` counts using the method of moments.

    Variance in the rates beyond sampling noise is attributed to real differences between hosts. The prior strength
    is at least two documents, matching a uniform prior, and at most the number of documents it was fitted on.
    """
    doc_count = F.col("documents").cast("double")
    failure_count = F.col("failures").cast("double")
    sums = hosts.agg(
        F.count("*"),
        F.sum(doc_count),
        F.sum(failure_count),
        F.sum(doc_count * doc_count),
        F.sum(failure_count * failure_count / doc_count),
    )
    n_hosts, n_docs, n_failures, sum_sq_counts, weighted_sum_sq_rates = sums.first()
    if not n_hosts:
        return BetaPrior(0.0, 2.0)
    mean = n_failures / n_docs
    bernoulli_var = mean * (1 - mean)
    excess_var = (
        weighted_sum_sq_rates - n_docs * mean**2 - bernoulli_var * (n_hosts - 1)
    )
    max_excess_var = bernoulli_var * (n_docs - sum_sq_counts / n_docs - (n_hosts - 1))
    strength = (
        max_excess_var / excess_var - 1
        if min(excess_var, max_excess_var) > 1e-9 * n_hosts
        else n_docs
    )
    return BetaPrior(mean, max(2.0, min(strength, n_docs)))


def evaluate_hosts(
    metrics: DataFrame,
    rules: QualityRules = QualityRules(),
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Aggregate document metrics by host into per-rule and overall failure counts, a smoothed rate and `host_blocked`."""
    failures = rules.failures()
    rule_counts = [F.count_if(failed).alias(rule) for rule, failed in failures.items()]
    totals = [
        F.count("*").alias("documents"),
        F.count_if(F.greatest(*failures.values())).alias("failures"),
    ]
    hosts = materialize(
        metrics.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(*totals, *rule_counts)
    )
    mean, strength = fit_prior(hosts)
    smoothed_rate = (F.col("failures") + mean * strength) / (
        F.col("documents") + strength
    )
    return hosts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_blocked": smoothed_rate > max_failure_rate,
        }
    )


def apply_host_rules(
    documents: DataFrame,
    *,
    origin: str = "source",
    keep: Sequence[str] = ID_COLUMNS,
    rules: QualityRules = QualityRules(),
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Compute metrics for each `text` and mark it `kept` unless it fails a base rule or its host is blocked.

    `origin` names the column containing a URL or hostname. Returns one row per input row, with the `keep` columns plus
    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`, `kept`, `host`,
    `host_failure_rate` and `host_blocked`. Texts are scanned once and never shuffled.

    A host is blocked if its smoothed failure rate is strictly greater than `max_failure_rate`. A null or empty text
    has no words and fails. A document without an origin has no host and is checked against the base rules only.
    Duplicate rows are counted separately. Other columns are ignored unless listed in `keep`. Empty input returns no
    rows.
    """
    with_host = documents.select(
        pack_passthrough(keep),
        extract_host(text_or_empty(origin)).alias("host"),
        "text",
    )
    schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    metrics = materialize(
        map_rows(
            with_host,
            [PASSTHROUGH_COL, "host"],
            _compute_batch_metrics,
            schema,
            text_bytes(),
        )
    )
    host_status = evaluate_hosts(metrics, rules, max_failure_rate).select(
        "host", "host_failure_rate", "host_blocked"
    )

    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    results = join_dimension(metrics, host_status, "host", "left").select(
        PASSTHROUGH_COL,
        *METRIC_COLUMNS[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & ~is_blocked).alias("kept"),
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )
    return unpack_passthrough(results, keep)
