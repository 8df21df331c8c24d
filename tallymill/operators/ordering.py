"""Distributed window functions for windows that are too large for one task.

A standard window sends each window partition, or the whole table if unpartitioned, to a single task. These
operators range-partition the rows, process each partition independently, and combine the results using
per-partition summaries. The partitions are materialized first, because their boundaries are sampled and
must stay the same for every reader and after executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName
from tallymill.operators.skew import find_hot_keys
from tallymill.settings import SHUFFLE_PARTITIONS
from tallymill.storage.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _range_partition(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by `order`, adding the partition ID (`_slice`) and the 1-based row number in it (`_place`)."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_place": local_row_number}
        )
    )


def _compute_partition_offsets(summaries: Sequence[Row], measure: str) -> list:
    """Return the exclusive prefix sums of `measure` over the per-partition summaries, followed by the grand total."""
    totals_by_partition = {
        summary["_slice"]: summary[measure] or 0 for summary in summaries
    }
    partition_ids = range(max(totals_by_partition, default=0) + 1)
    return list(
        accumulate(
            (
                totals_by_partition.get(partition_id, 0)
                for partition_id in partition_ids
            ),
            initial=0,
        )
    )


def _get_partition_value(values: Sequence) -> Column:
    return F.get(F.lit(list(values)), "_slice")


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number as the first column. `order` should have no ties."""
    partitioned_df = _range_partition(df, order)
    row_offsets = _compute_partition_offsets(
        partitioned_df.groupBy("_slice").count().collect(), "count"
    )
    return partitioned_df.select(
        (_get_partition_value(row_offsets) + F.col("_place")).alias(name), *df.columns
    )


def with_running_total(
    df: DataFrame, order: Sequence[ColumnOrName], measure: str
) -> DataFrame:
    """Add `position`, the measure's `running_total` up to and including the current row, and its `grand_total`."""
    partitioned_df = _range_partition(df, order)
    summaries = (
        partitioned_df.groupBy("_slice")
        .agg(F.count("*").alias("rows"), F.sum(measure).alias("sum"))
        .collect()
    )
    row_offsets = _compute_partition_offsets(summaries, "rows")
    sum_offsets = _compute_partition_offsets(summaries, "sum")
    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.repartitionById(
        SHUFFLE_PARTITIONS.of(df.sparkSession), "_slice"
    ).select(
        *df.columns,
        (_get_partition_value(row_offsets) + F.col("_place")).alias("position"),
        (
            _get_partition_value(sum_offsets)
            + F.coalesce(F.sum(measure).over(cumulative_window), F.lit(0))
        ).alias("running_total"),
        F.lit(sum_offsets[-1]).alias("grand_total"),
    )


def with_lag_lead(
    df: DataFrame, key: str, order: Sequence[str], value: Column
) -> DataFrame:
    """Add the 1-based row `number` and the lag (`previous`) and lead (`next`) of `value` within each key.

    The key and value must be non-null (wrap a nullable value in a struct), and `order` must have no ties
    between distinct rows. Only hot keys are range-partitioned; other keys use a standard window.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return _lag_lead_within_partitions(df, [key], order, value)
    non_skewed_df = _lag_lead_within_partitions(
        df.filter(~hot_keys.is_hot()), [key], order, value
    )
    return non_skewed_df.unionByName(
        _lag_lead_across_partitions(df.filter(hot_keys.is_hot()), key, order, value)
    )


def _lag_lead_within_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            "number": F.row_number().over(window).cast("bigint"),
            "previous": F.lag(value).over(window),
            "next": F.lead(value).over(window),
        }
    )


def _lag_lead_across_partitions(
    df: DataFrame, key: str, order: Sequence[str], value: Column
) -> DataFrame:
    partitioned_df = _range_partition(df, [key, *order])
    summaries = partitioned_df.groupBy(key, "_slice").agg(
        F.count("*").alias("rows"),
        F.min_by(value, "_place").alias("first"),
        F.max_by(value, "_place").alias("last"),
    )
    summary_window = Window.partitionBy(key).orderBy("_slice")
    boundaries = summaries.select(
        key,
        "_slice",
        (F.sum("rows").over(summary_window) - F.col("rows")).alias("_rows_before"),
        F.lag("last").over(summary_window).alias("_before"),
        F.lead("first").over(summary_window).alias("_after"),
    )
    windowed_df = _lag_lead_within_partitions(
        partitioned_df, [key, "_slice"], ["_place"], value
    )
    return windowed_df.join(boundaries, [key, "_slice"]).select(
        *df.columns,
        (F.col("_rows_before") + F.col("number")).alias("number"),
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("next", "_after").alias("next"),
    )
