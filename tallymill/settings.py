"""Tuning settings read from the Spark session config. They affect performance, never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark config setting and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
# Minimum row count at which a skewed key may be worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.tallymill.hotKeyRows", 50_000)
# Tables up to this size are fully rewritten instead of searched for matching rows. Also the small-file threshold.
SMALL_TABLE_BYTES = Setting("spark.tallymill.smallTableBytes", 8 * 1024 * 1024)
# Approximate number of basket entries loaded per task when counting item co-occurrences.
TILE_ENTRIES = Setting("spark.tallymill.tileEntries", 2_000_000)
