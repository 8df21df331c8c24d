"""Detect hot keys and salt them to spread their rows across tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Expected number of sampled rows for a key at the hot key threshold. Determines the sampling fraction.
_SAMPLE_ROWS_AT_THRESHOLD = 200


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a column, possibly including null, and the number of salt buckets (`slices`) for each.

    The choice of values only affects load balancing, never the result.
    """

    column: str
    values: tuple[Any, ...] = ()
    slices: int = 1

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def salt(self) -> str:
        """The name of the salt column added by `scatter` and `replicate`, used as an additional join key."""
        return f"_{self.column}_slice"

    def is_hot(self) -> Column:
        key = F.col(self.column)
        is_hot_value = key.isin([value for value in self.values if value is not None])
        return F.when(key.isNull(), None in self.values).otherwise(is_hot_value)

    def scatter(self, df: DataFrame, salt_column: str | None = None) -> DataFrame:
        """Assign each hot-key row to one salt bucket, and all other rows to bucket 0.

        The salt is a hash of the row and its partition ID. Unlike a random salt, it is stable across task
        retries, and duplicate rows in different partitions still spread out. Double columns are excluded,
        because floating-point sums can differ when recomputed.
        """
        stable_columns = [
            name for name, sql_type in df.dtypes if "double" not in sql_type
        ]
        salt_bucket = F.pmod(
            F.hash(F.spark_partition_id(), *stable_columns), F.lit(self.slices)
        )
        return df.withColumn(
            salt_column or self.salt, F.when(self.is_hot(), salt_bucket).otherwise(0)
        )

    def replicate(self, df: DataFrame, salt_column: str | None = None) -> DataFrame:
        """Replicate each hot-key row to every salt bucket, and assign all other rows to bucket 0."""
        max_bucket = F.when(self.is_hot(), self.slices - 1).otherwise(0)
        return df.withColumn(
            salt_column or self.salt, F.explode(F.sequence(F.lit(0), max_bucket))
        )


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Estimate from a sample which values of `column` would each fill more than half a shuffle partition.

    At most two values per partition can qualify, which bounds the rows collected to the driver.
    """
    spark = df.sparkSession
    min_rows = HOT_KEY_ROWS.of(spark)
    max_keys = 2 * SHUFFLE_PARTITIONS.of(spark)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / min_rows)
    sample = df.select(column).sample(fraction, seed=0)
    counts = sample.rollup(column).agg(
        F.grouping(column).alias("_is_total"), F.count("*").alias("_rows")
    )
    top_counts = (
        counts.orderBy(F.desc("_is_total"), F.desc("_rows"))
        .limit(max_keys + 1)
        .collect()
    )
    if not top_counts:
        return HotKeys(column)

    total_row, *key_counts = top_counts
    rows_per_bucket = max(min_rows * fraction, total_row["_rows"] / max_keys)
    hot_values = tuple(
        row[column] for row in key_counts if row["_rows"] > rows_per_bucket
    )
    return HotKeys(
        column, hot_values, math.ceil(key_counts[0]["_rows"] / rows_per_bucket)
    )
