"""Compute exact item co-occurrence counts without exploding large baskets into one row per pair.

The counts are the product of the basket-item matrix with its transpose, computed as a block multiplication.
Items are bucketed into *bands*, and each pair of bands forms a *tile* of the product. A task receives the
baskets with items in both of a tile's bands, as two arrays per basket, and returns only candidate pairs.
Pairs from small baskets are instead pre-aggregated before the shuffle, so each reaches its tile once.

Three kinds of skew are handled explicitly:

- A large basket is split by band, and each part is replicated to its tiles by a different task.
- A pair with `min_count` baskets must occur outside the `min_count - 1` largest. Those are *held out*:
  they are never sent to a tile, and each item only carries a bitmask of the ones that contain it.
- Items in a very large number of baskets get a dedicated band, whose tiles are salted by basket and
  return partial counts that are summed afterwards.
"""

from __future__ import annotations

import itertools
import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.measures import sum_or_zero
from tallymill.operators import tiles
from tallymill.operators.aggregates import add_up
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import Dimension, join_star
from tallymill.settings import SHUFFLE_PARTITIONS, TILE_ENTRIES
from tallymill.storage.scratch import materialize

# Pickle the tiles module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tiles)

_POPULAR_BAND = 0
# The bitmask of held-out baskets must fit in one signed byte.
_MAX_HELD_BANDS = 7
# Maximum number of items in a small basket.
_SMALL_BASKET_SIZE = 4


def count_co_occurrences(
    df: DataFrame, *, basket: str, item: str, min_count: int, best: int | None = None
) -> DataFrame:
    """Return the pairs of distinct items that co-occur in at least `min_count` baskets.

    The result has `item_a` < `item_b`, their co-occurrence count (`together`) and each item's basket
    count (`baskets_a`, `baskets_b`). Duplicate rows and rows with a null basket or item are ignored.

    If `best` is set, a pair may be pruned unless it ranks in the top `best` for one of its items.
    Pairs are ranked by Jaccard similarity, with ties broken by the lower partner item.
    """
    if min_count < 1:
        raise ValueError(f"a pair needs at least 1 shared basket, not {min_count}")
    entries = materialize(
        drop_null_rows(df, basket, item)
        .select(basket, item)
        .toDF("basket", "item")
        .distinct()
    )
    basket_sizes = materialize(entries.groupBy("basket").count())
    largest_baskets = (
        basket_sizes.orderBy(F.desc("count"), "basket")
        .limit(min(min_count - 1, _MAX_HELD_BANDS))
        .collect()
    )
    basket_bits = [
        F.when(F.col("basket") == row.basket, 1 << bit_index)
        for bit_index, row in enumerate(largest_baskets)
    ]
    held_out_bit = F.coalesce(*basket_bits, F.lit(0)).cast("tinyint")
    item_stats = entries.groupBy("item").agg(
        F.count("*").alias("baskets"), F.bit_or(held_out_bit).alias("held")
    )
    item_stats = materialize(item_stats.filter(F.col("baskets") >= min_count))

    pairs = _count_in_tiles(
        entries.filter(held_out_bit == 0),
        basket_sizes.filter(held_out_bit == 0),
        item_stats,
        min_count,
        best,
    )
    item_dims = [
        Dimension(
            item_stats.toDF(*(f"{name}_{suffix}" for name in item_stats.columns)),
            f"item_{suffix}",
        )
        for suffix in "ab"
    ]
    total_count = F.col("counted") + F.bit_count(
        F.col("held_a").bitwiseAND(F.col("held_b"))
    )
    return (
        join_star(pairs, item_dims, costly=True)
        .select(
            "item_a", "item_b", total_count.alias("together"), "baskets_a", "baskets_b"
        )
        .filter(F.col("together") >= min_count)
    )


def _count_in_tiles(
    entries: DataFrame,
    basket_sizes: DataFrame,
    item_stats: DataFrame,
    min_count: int,
    best: int | None,
) -> DataFrame:
    """Return the co-occurrence count (`counted`) within `entries` for every candidate pair."""
    num_bands, entries_per_band = _plan_bands(basket_sizes)
    is_popular = F.col("baskets") > entries_per_band
    num_popular_splits = max(
        1,
        math.ceil(
            item_stats.filter(is_popular).agg(sum_or_zero("baskets")).first()[0]
            / entries_per_band
        ),
    )
    band = F.when(is_popular, _POPULAR_BAND).otherwise(
        F.pmod(F.xxhash64("item"), F.lit(num_bands)) + 1
    )
    enriched_entries = join_star(
        entries, [Dimension(item_stats, "item"), Dimension(basket_sizes, "basket")]
    )
    entry = F.struct("item", "held", "baskets").alias("entry")
    is_small = F.col("count") <= _SMALL_BASKET_SIZE
    banded_entries = materialize(
        enriched_entries.select(
            "basket", band.alias("band"), entry, is_small.alias("small")
        )
    )
    large_basket_rows = _replicate_large_baskets(banded_entries.filter(~F.col("small")))
    tile_rows = large_basket_rows.unionByName(
        _count_small_basket_pairs(banded_entries.filter("small")),
        allowMissingColumns=True,
    )

    item_type = dict(entries.dtypes)["item"]
    pairs = (
        _partition_by_tile(tile_rows, num_popular_splits, min_count, best)
        .groupBy("task", "left_band", "right_band", "cut")
        .applyInArrow(
            tiles.count_tile, f"item_a {item_type}, item_b {item_type}, counted bigint"
        )
    )
    return add_up(pairs, ["item_a", "item_b"]) if num_popular_splits > 1 else pairs


def _plan_bands(basket_sizes: DataFrame) -> tuple[int, int]:
    """Return the minimum band count that gives every core a tile and keeps tiles small, and the entries per band.

    An entry is replicated to one tile for each band its basket spans. A basket of n entries therefore shuffles
    at most n * min(n, num_bands) entries, so a histogram of basket sizes is enough to estimate the load.
    """
    spark = basket_sizes.sparkSession
    size = F.col("count").cast("double")
    by_magnitude = basket_sizes.groupBy(F.floor(F.log2(size)))
    histogram = by_magnitude.agg(
        F.sum(size).alias("entries"), F.sum(size * size).alias("squares")
    ).collect()
    min_tiles = spark.sparkContext.defaultParallelism
    max_tile_entries = TILE_ENTRIES.of(spark)

    def has_enough_tiles(num_bands: int) -> bool:
        num_tiles = num_bands * (num_bands + 1) // 2
        shuffled_entries = sum(
            min(bucket.squares, bucket.entries * num_bands) for bucket in histogram
        )
        return (
            num_tiles >= min_tiles and shuffled_entries <= num_tiles * max_tile_entries
        )

    num_bands = next(filter(has_enough_tiles, itertools.count(1)))
    return num_bands, max(
        1, math.ceil(sum(bucket.entries for bucket in histogram) / num_bands)
    )


def _count_small_basket_pairs(banded_entries: DataFrame) -> DataFrame:
    """Aggregate small baskets into one tile row per distinct pair, with one item per side and the count as `weight`."""
    baskets = banded_entries.groupBy("basket").agg(
        F.sort_array(F.collect_list(F.struct("band", "entry"))).alias("all")
    )
    right_entry = F.explode(
        F.slice("all", F.col("place") + 2, _SMALL_BASKET_SIZE)
    ).alias("right")
    pairs = baskets.select("all", F.posexplode("all").alias("place", "left")).select(
        "left", right_entry
    )
    sides = ("left", "right")
    return (
        pairs.groupBy(*sides)
        .count()
        .select(
            *(F.col(side)["band"].alias(f"{side}_band") for side in sides),
            *(F.array(F.col(side)["entry"]).alias(side) for side in sides),
            F.col("count").alias("weight"),
        )
    )


def _replicate_large_baskets(banded_entries: DataFrame) -> DataFrame:
    """Group each basket's items by band and replicate them to every tile that needs them, as `left`, `right` or both."""
    basket_bands = (
        banded_entries.groupBy("basket")
        .agg(F.collect_set("band").alias("bands"))
        .withColumn("band", F.explode("bands"))
    )
    repartitioned = banded_entries.repartition(
        SHUFFLE_PARTITIONS.of(banded_entries.sparkSession), "basket", "band"
    )
    entries_by_band = repartitioned.groupBy("basket", "band").agg(
        F.collect_list("entry").alias("entries")
    )
    band = F.col("band")
    other_band = F.col("other")
    entries = F.col("entries")
    replicated = entries_by_band.join(basket_bands, ["basket", "band"]).withColumn(
        "other", F.explode("bands")
    )
    return replicated.filter((band != other_band) | (F.size(entries) > 1)).select(
        "basket",
        F.least(band, other_band).alias("left_band"),
        F.greatest(band, other_band).alias("right_band"),
        F.when(band <= other_band, entries).alias("left"),
        F.when(band >= other_band, entries).alias("right"),
        F.lit(1).alias("weight"),
    )


def _partition_by_tile(
    tile_rows: DataFrame, num_popular_splits: int, min_count: int, best: int | None
) -> DataFrame:
    """Repartition the rows by tile. Pruning is disabled for salted tiles, since their counts are only partial."""
    left_band = F.col("left_band")
    right_band = F.col("right_band")
    num_splits = F.when(right_band == _POPULAR_BAND, num_popular_splits**2).when(
        left_band == _POPULAR_BAND, num_popular_splits
    )
    # Assign tiles to partitions round-robin. Hashing so few keys would overload some partitions and leave others empty.
    num_partitions = SHUFFLE_PARTITIONS.of(tile_rows.sparkSession)
    tile_index = (
        F.shiftright(right_band * (right_band - 1), 1) + left_band + F.col("cut")
    )
    salt_hash = F.when(F.isnull("basket"), F.xxhash64("left", "right")).otherwise(
        F.xxhash64("basket")
    )
    return (
        tile_rows.withColumn("cut", F.pmod(salt_hash, num_splits.otherwise(1)))
        .withColumn("min_count", F.when(num_splits > 1, 1).otherwise(min_count))
        .withColumn("best", F.when(num_splits > 1, None).otherwise(best).cast("bigint"))
        .withColumn("task", F.pmod(tile_index, F.lit(num_partitions)).cast("int"))
        .repartitionById(num_partitions, "task")
    )
