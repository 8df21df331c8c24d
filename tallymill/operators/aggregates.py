"""Grouped aggregations. All use map-side partial aggregation, so a hot key shuffles one row per task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName
from tallymill.functions.measures import percentage, sum_or_zero

_NUM_TASK_GROUPS = 512


def sum_by(
    rows: DataFrame, keys: Sequence[ColumnOrName], **measures: ColumnOrName
) -> DataFrame:
    """Sum each measure per key into a column named after its keyword. All-null groups sum to 0."""
    return rows.groupBy(*keys).agg(
        *(sum_or_zero(value).alias(name) for name, value in measures.items())
    )


def add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial totals into one row per key, summing every non-key column and preserving its type."""
    sum_exprs = [
        F.sum(name).cast(sql_type).alias(name)
        for name, sql_type in totals.dtypes
        if name not in keys
    ]
    return totals.groupBy(*keys).agg(*sum_exprs)


def cast_decimals_to_double(totals: DataFrame) -> DataFrame:
    """Cast the decimal columns of the final totals to double."""
    decimal_columns = [
        name for name, sql_type in totals.dtypes if sql_type.startswith("decimal")
    ]
    return totals.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def task_group_key() -> Column:
    """Return a grouping key for a two-stage sketch merge: first within groups of tasks, then across them.

    With few groups and very many tasks, a single-stage merge would shuffle gigabytes of sketches to one task.
    """
    return F.pmod(F.spark_partition_id(), F.lit(_NUM_TASK_GROUPS)).alias("task_group")


def add_completion_rate(counts: DataFrame) -> DataFrame:
    """Add `completion_pct`: `completed` as an unrounded percentage of `total`."""
    return counts.withColumn("completion_pct", percentage("completed", "total"))


def rate_by(
    rows: DataFrame, keys: Sequence[ColumnOrName], condition: ColumnOrName
) -> DataFrame:
    """Count the matching rows (`completed`) and all rows (`total`) per key, and add `completion_pct`."""
    counts = rows.groupBy(*keys).agg(
        F.count_if(condition).alias("completed"), F.count("*").alias("total")
    )
    return add_completion_rate(counts)


def _struct_excluding(rows: DataFrame, excluded_columns: Sequence[str]) -> Column:
    return F.struct(*(name for name in rows.columns if name not in excluded_columns))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the lowest `order` values for each key. Tied rows should be identical."""
    first_row = F.min_by(_struct_excluding(rows, keys), F.struct(*order))
    return rows.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, summed: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest `order` value for each key, with the `summed` columns summed per key."""
    last_row = F.max_by(_struct_excluding(rows, [*keys, *summed]), order)
    sum_exprs = [F.sum(name).alias(name) for name in summed]
    return (
        rows.groupBy(*keys)
        .agg(last_row.alias("_row"), *sum_exprs)
        .select(*keys, "_row.*", *summed)
    )


def get_latest_records(
    versions: DataFrame, key: str, *columns: ColumnOrName
) -> DataFrame:
    """Deduplicate a dimension, returning `columns` from the row with the highest `record_no` per non-null key.

    Joining to this instead of the raw versions prevents re-sent records from duplicating fact rows.
    """
    keyed_versions = versions.filter(F.isnotnull(key)).select(
        key, "record_no", *columns
    )
    return last_per_key(keyed_versions, [key], "record_no").drop("record_no")


def union_with_tag(dfs_by_name: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union DataFrames with the same schema, recording each row's source name in the column named by `tag`."""
    tagged_dfs = [
        df.select(F.lit(name).alias(tag), "*") for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
