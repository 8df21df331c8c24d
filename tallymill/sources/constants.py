"""Build small DataFrames from driver-side values, such as control totals or model metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan. Unlike `createDataFrame`, this starts no Python workers."""
    values = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )
