"""Shared training utilities for document classifiers: the holdout split, bounded sampling, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import quoted_col, text_bytes
from tallymill.storage.scratch import materialize

# Sampled labels are broadcast, at 16 bytes each.
MAX_SAMPLE_SIZE = 2_000_000


def is_held_out() -> Column:
    """Return whether a row's `doc_id` is in the 20% held out for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return `(doc_id, label, text)` for at most `size` labelled documents, sampled by lowest id hash.

    Labels other than 0 and 1, null ids and ids with conflicting labels are dropped. Duplicate ids are deduplicated,
    keeping the minimum text. Only the sample is shuffled.
    """
    if not 0 < size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"the sample size must be between 1 and {MAX_SAMPLE_SIZE}")
    valid_df = labels_df.filter(
        F.col("doc_id").isNotNull() & quoted_col(label_col).isin(0, 1)
    )
    # Pre-filter to ids with low hashes, so the final sort only handles about twice the sample size.
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    valid_df = valid_df.filter(
        uniform_hash
        < (2 * size + 100) / max(valid_df.select("doc_id").distinct().count(), 1)
    )
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg(quoted_col(label_col)).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels_df = consistent_df.orderBy(uniform_hash, "doc_id").limit(size)
    matched_df = documents_df.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return materialize(
        matched_df.groupBy("doc_id", F.col("label").cast("int")).agg(
            F.min("text").alias("text")
        )
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights that map a few features to calibrated logits, using Newton's method.

    Labels are smoothed with one pseudo-example per class (Platt, 1999), so that weights stay finite when the
    classes are perfectly separable.
    """
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, features.T @ (probabilities - targets))
    return weights
