"""Join operator results back to the documents, shuffling only the affected documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import content_key
from tallymill.operators.joins import fits_broadcast, join_dimension, apply_bloom_filter
from tallymill.storage.scratch import materialize_step

_CONTENT_KEY_COL = "_content"


def attach(rows: DataFrame, findings: DataFrame, key: str) -> DataFrame:
    """Left join `rows` to `findings` on `key`. `findings` must have at most one row per key.

    If `findings` is too large to broadcast, a size-bounded Bloom filter on its keys lets non-matching rows bypass the
    shuffle. In that case `rows` is scanned more than once, so it must be deterministic.
    """
    if fits_broadcast(findings):
        return rows.join(findings, key, "left")
    keys = findings.select(key)
    joined = join_dimension(apply_bloom_filter(rows, keys), findings, key, "left")
    return joined.unionByName(
        apply_bloom_filter(rows, keys, "left_anti"), allowMissingColumns=True
    )


def deduplicate_documents(
    documents: DataFrame, find_duplicates: Callable[..., DataFrame]
) -> DataFrame:
    """Return the full rows that `find_duplicates(documents, keep=...)` marks as `kept`, at most one per identical row.

    Only a digest of each row is passed through the operator, and its scratch tables are deleted before returning. Most
    retained documents bypass the shuffle. `documents` is scanned more than once, so it must be deterministic.
    """
    keyed = documents.withColumn(_CONTENT_KEY_COL, content_key(documents.columns))

    def find_affected_keys() -> DataFrame:
        grouped = find_duplicates(keyed, keep=[_CONTENT_KEY_COL]).groupBy(
            _CONTENT_KEY_COL
        )
        keep_flags = grouped.agg(
            F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
        )
        return keep_flags.filter(~F.col("all_stay")).drop("all_stay")

    affected = materialize_step(documents.sparkSession, find_affected_keys)
    keys = affected.select(_CONTENT_KEY_COL)
    dropped_keys = affected.filter(~F.col("one_stays")).select(_CONTENT_KEY_COL)
    retained = (
        apply_bloom_filter(keyed, keys)
        .dropDuplicates([_CONTENT_KEY_COL])
        .join(dropped_keys, _CONTENT_KEY_COL, "left_anti")
    )
    return (
        apply_bloom_filter(keyed, keys, "left_anti")
        .unionByName(retained)
        .drop(_CONTENT_KEY_COL)
    )
