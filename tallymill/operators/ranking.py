"""Global and per-group top-N rankings. The sort order should end in a unique key to break ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName
from tallymill.operators.ordering import with_row_number

# Up to this limit, each task's top rows are merged in a single partition. Larger rankings use a full sort.
_MAX_MERGED_ROWS = 10_000


def top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int | None) -> DataFrame:
    """Return the top `n` rows by `order`, or all rows if `n` is None, with a unique 1-based `rank` as the first column.

    `rank` is an `int` when `n` is set, and a `bigint` otherwise.
    """
    if n is not None and n < 0:
        raise ValueError(f"a ranking cannot have {n} rows")
    if n is not None and n <= _MAX_MERGED_ROWS:
        rank = F.row_number().over(Window.orderBy(*order))
        return df.orderBy(*order).limit(n).select(rank.alias("rank"), "*")
    ranked_df = with_row_number(df, order, "rank")
    return (
        ranked_df
        if n is None
        else ranked_df.filter(F.col("rank") <= n).withColumn(
            "rank", F.col("rank").cast("int")
        )
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with the key columns first, then a 1-based `rank`, then the rest.

    Spark applies the limit within each task before the shuffle (`WindowGroupLimit`), so a skewed group
    shuffles at most `n` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).alias("rank")
    non_key_columns = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank, *non_key_columns).filter(F.col("rank") <= n)
