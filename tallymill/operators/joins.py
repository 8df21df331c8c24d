"""Skew-tolerant equi-joins.

A broadcast is never forced on a side of unknown size. A side under `spark.sql.autoBroadcastJoinThreshold`
is left for Spark to broadcast, which makes skew harmless. Above that size, a shuffle join is used and its hot
keys are salted. Adaptive query execution cannot be relied on for this: it does not split a skewed join whose
other side comes directly from an aggregation on the join key, as every deduplicated dimension does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName
from tallymill.operators.aggregates import sum_by
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.skew import HotKeys, find_hot_keys
from tallymill.storage.scratch import materialize

_BLOOM_FILTER_WORD_BITS = 20


class Dimension(NamedTuple):
    """A dimension table, its unique join key, and the join type: `inner`, `left`, `left_semi` or `left_anti`."""

    rows: DataFrame
    key: str
    how: str = "inner"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the session's broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= get_broadcast_threshold(rows.sparkSession)


def measured(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to get accurate size statistics, unless it already fits in a broadcast.

    Size estimates ignore filters and aggregations, so a small dimension derived from a large input looks large.
    Materializing it is cheap compared with an unnecessary shuffle of the fact table.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def join_salted(facts: DataFrame, dimension: Dimension, hot_keys: HotKeys) -> DataFrame:
    """Join a fact table to a dimension, salting the fact table's given hot keys."""
    dimension_df, key, how = dimension
    if not hot_keys:
        return facts.join(dimension_df, key, how)
    return (
        hot_keys.scatter(facts)
        .join(hot_keys.replicate(dimension_df), [key, hot_keys.salt], how)
        .drop(hot_keys.salt)
    )


def join_star(
    facts: DataFrame, dimensions: Sequence[Dimension], *, costly: bool = False
) -> DataFrame:
    """Join a fact table to several dimensions, each on its own join key.

    Each dimension too large to broadcast needs an extra scan of the facts to detect hot keys. Set `costly`
    if the facts are parsed or aggregated, so that they are materialized instead of recomputed.
    """
    shuffle_keys = [
        dimension.key for dimension in dimensions if not fits_broadcast(dimension.rows)
    ]
    if shuffle_keys and costly:
        facts = materialize(facts)
    hot_keys_by_column = {key: find_hot_keys(facts, key) for key in shuffle_keys}
    for dimension in dimensions:
        facts = join_salted(
            facts,
            dimension,
            hot_keys_by_column.get(dimension.key, HotKeys(dimension.key)),
        )
    return facts


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join a fact table to a single dimension that has at most one row per join key."""
    return join_star(facts, [Dimension(dimension, key, how)], costly=costly)


def aggregate_and_join(
    facts: DataFrame, dimension: DataFrame, key: str, **measures: ColumnOrName
) -> DataFrame:
    """Sum the measures per key, then inner join the totals to the dimension.

    Aggregating first means the join sees one row per key. Spark does not apply this optimization itself.
    """
    return sum_by(facts, [key], **measures).join(dimension, key)


def _alias_join_keys(keys: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return `keys` with underscore-prefixed column names, and the null-safe join conditions on them."""
    aliased_keys = keys.toDF(*(f"_{name}" for name in keys.columns))
    return aliased_keys, [
        F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys.columns
    ]


def semi_join_null_safe(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` to `keys` on all columns of `keys`, using null-safe equality."""
    return rows.join(*_alias_join_keys(keys), "left_semi")


def anti_join_null_safe(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left anti join `rows` to `keys` on all columns of `keys`, using null-safe equality."""
    return rows.join(*_alias_join_keys(keys), "left_anti")


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows that match `keys`, plus false positives; `left_anti` keeps the rest. `rows` is never shuffled.

    Key types must match on both sides. The keys are hashed into a bitmap of at most about a million words, so it
    can always be broadcast. With ten million keys, the false positive rate is about one in seven.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_FILTER_WORD_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )


def combine_repeated(
    rows: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `combine(rows)`, where `combine` operates per key and leaves rows with a unique key unchanged.

    For a large table, only the key columns are shuffled to find duplicates, and most rows with a unique key
    bypass `combine`. `rows` is evaluated more than once, so it must be deterministic.
    """
    if fits_broadcast(rows):
        return combine(rows)
    duplicate_keys = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(*keys)
    )
    return combine(apply_bloom_filter(rows, duplicate_keys)).unionByName(
        apply_bloom_filter(rows, duplicate_keys, "left_anti")
    )


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join where a key with m left and n right rows yields m * n rows. `right` should be the smaller side.

    Either side may be skewed. Each is salted on its own hot keys and replicated for the other's, so a key
    that is hot on both sides is spread over a grid of tasks.
    """
    left = drop_null_rows(left, key)
    right = measured(drop_null_rows(right, key))
    if fits_broadcast(right):
        return left.join(right, key)
    left = materialize(left)
    left_hot_keys = find_hot_keys(left, key)
    right_hot_keys = find_hot_keys(right, key)
    left = right_hot_keys.replicate(left_hot_keys.scatter(left, "_row"), "_column")
    right = left_hot_keys.replicate(right_hot_keys.scatter(right, "_column"), "_row")
    return left.join(right, [key, "_row", "_column"]).drop("_row", "_column")
