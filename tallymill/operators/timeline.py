"""Time-series operators that use per-key windows.

Inputs must have one row per key and time bucket (such as an hour or a day), so aggregate to that grain first.
This bounds each window partition by the number of time buckets, regardless of how many raw rows a key has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    facts: DataFrame, versions: DataFrame, *, key: str, time: str, order: str
) -> DataFrame:
    """Join each fact to the attributes of its key's effective version, or to nulls if there is none.

    The effective version has the highest `order` among those whose `time` is at or before the fact's.
    Both inputs are unioned and processed in a single window pass, so a fact never matches multiple versions.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (key, time, order)
    ]
    changes = versions.filter(F.isnotnull(key)).select(
        key, time, F.struct(order, *attribute_cols).alias("_version")
    )
    is_fact = F.isnull("_version")
    window = (
        Window.partitionBy(key)
        .orderBy(time, is_fact)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = facts.unionByName(changes, allowMissingColumns=True).withColumn(
        "_in_force", F.max("_version").over(window)
    )
    return combined.filter(is_fact).select(
        *facts.columns, *(f"_in_force.{name}" for name in attribute_cols)
    )


def merge_spans(
    spans: DataFrame, *, key: str, first: str, last: str, max_gap: timedelta
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart, summing the other columns.

    Merging incrementally gives the same result as merging all spans at once.
    """
    window = Window.partitionBy(key).orderBy(first, last)
    merge_cutoff = F.max(last).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(max_gap)
    span_id = F.count_if("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in spans.columns
        if name not in (key, first, last)
    ]
    return (
        spans.withColumn("_opens", F.col(first) > merge_cutoff)
        .withColumn("_span", span_id)
        .groupBy(key, "_span")
        .agg(F.min(first).alias(first), F.max(last).alias(last), *sum_exprs)
        .drop("_span")
    )


def compute_longest_streaks(df: DataFrame, *, key: str, day: str) -> DataFrame:
    """Return each key's `last_date` and `longest_streak` of consecutive days, given one row per key and day."""
    streak_id = F.unix_date(day) - F.row_number().over(
        Window.partitionBy(key).orderBy(day)
    )
    by_streak = df.withColumn("_streak", streak_id).groupBy(key, "_streak")
    streaks = by_streak.agg(
        F.max(day).alias("end"), F.count("*").cast("int").alias("length")
    )
    return streaks.groupBy(key).agg(
        F.max("end").alias("last_date"), F.max("length").alias("longest_streak")
    )


def count_rolling_distinct(
    df: DataFrame, *, key: str, day: str, spans: dict[str, int]
) -> DataFrame:
    """Compute exact distinct key counts over trailing windows for each day in the input.

    `spans` maps output column names to window lengths in days. Each row is valid only until its key's next
    occurrence, so every key is counted once. Rows are first aggregated into a histogram of validity
    durations, and only that histogram is exploded across the following days.
    """
    max_span = max(spans.values())
    next_active_day = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    durations = df.select(
        day, F.least(F.datediff(next_active_day, day), F.lit(max_span)).alias("stands")
    )
    age = F.col("age")
    day_offsets = F.sequence(F.lit(0), F.col("stands") - 1)
    exploded = (
        durations.groupBy(day, "stands")
        .count()
        .withColumn("age", F.explode(day_offsets))
    )
    count_exprs = [
        F.sum(F.when(age < length, F.col("count"))).alias(name)
        for name, length in spans.items()
    ]
    daily_counts = exploded.groupBy(F.date_add(day, age).alias(day)).agg(
        *count_exprs, F.min(age).alias("age")
    )
    return daily_counts.filter(age == 0).drop("age")
