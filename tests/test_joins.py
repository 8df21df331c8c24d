"""Tests that salted joins match plain joins and distribute hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallymill.operators.joins import (
    combine_repeated,
    join_many_to_many,
    join_dimension,
    apply_bloom_filter,
    semi_join_null_safe,
    anti_join_null_safe,
)
from tallymill.operators.skew import find_hot_keys
from tests.tables import (
    make_df,
    get_max_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)


def make_skewed_df(spark, num_rows=90):
    """Build a DataFrame in which a third of the rows have key 1 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(num_rows, numPartitions=6).select(key.alias("key"), "id")


def test_hot_keys_include_null(large_spark):
    assert set(find_hot_keys(make_skewed_df(large_spark), "key").values) == {1, None}


def test_uniform_small_and_empty_inputs_have_no_hot_keys(spark, large_spark):
    assert not find_hot_keys(make_skewed_df(large_spark), "id")
    assert not find_hot_keys(make_skewed_df(large_spark, 0), "key")
    assert not find_hot_keys(make_skewed_df(spark), "key")


def test_sampling_detects_hot_keys_at_default_threshold(spark):
    assert set(find_hot_keys(make_skewed_df(spark, 900_000), "key").values) == {1, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(either_spark, how):
    fact_df = make_skewed_df(either_spark)
    dim_df = make_df(
        either_spark,
        [(1, "hot"), (4, "cold"), (5, "unused"), (None, "null")],
        key="bigint",
        x="string",
    )
    assert collect_sorted_rows(
        join_dimension(fact_df, dim_df, "key", how, costly=True)
    ) == collect_sorted_rows(fact_df.join(dim_df, "key", how))


def test_join_dimension_distributes_duplicate_rows_across_partitions(large_spark):
    large_spark.conf.set("spark.sql.shuffle.partitions", "32")
    fact_df = large_spark.range(6000, numPartitions=24).select(
        F.greatest("id", F.lit(2000)).alias("key")
    )
    dim_df = large_spark.range(6000).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    assert get_max_partition_share(fact_df.join(dim_df, "key")) > 1 / 3
    assert get_max_partition_share(join_dimension(fact_df, dim_df, "key")) < 0.15


def test_dimension_is_broadcast_only_below_threshold(spark, large_spark):
    def get_join_plan(session):
        return get_physical_plan(
            join_dimension(make_skewed_df(session), session.range(9).toDF("key"), "key")
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(large_spark)


def test_join_many_to_many_matches_plain_join_when_both_sides_are_skewed(either_spark):
    left_df = make_skewed_df(either_spark)
    right_df = make_df(
        either_spark,
        [(key, "same") for key in [1] * 20 + [4] * 20 + [7, 8, None]],
        key="bigint",
        x="string",
    )
    assert collect_sorted_rows(
        join_many_to_many(left_df, right_df, "key")
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_semi_and_anti_joins_are_null_safe(spark):
    df = make_df(spark, [(1, None), (1, "a"), (None, None)], a="int", b="string")
    keys_df = df.filter("a = 1 AND b IS NULL")
    assert collect_sorted_rows(semi_join_null_safe(df, keys_df)) == [(1, None)]
    assert collect_sorted_rows(anti_join_null_safe(df, keys_df)) == [
        (None, None),
        (1, "a"),
    ]


def test_bloom_filter_keeps_all_matches_and_shuffles_only_keys(large_spark):
    df = make_skewed_df(large_spark, 9000)
    keys_df = make_df(large_spark, [(4,), (None,), (-1,)], key="bigint")
    assert collect_sorted_rows(apply_bloom_filter(df, keys_df)) == collect_sorted_rows(
        semi_join_null_safe(df, keys_df)
    )
    assert collect_sorted_rows(
        apply_bloom_filter(df, keys_df, "left_anti")
    ) == collect_sorted_rows(anti_join_null_safe(df, keys_df))
    assert (
        get_physical_plan(apply_bloom_filter(df, keys_df)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_combine_repeated_skips_rows_with_unique_keys(large_spark):
    unique_rows = [(key, 1) for key in range(1, 500)]
    input_counts = []

    def sum_by_key(repeated_df):
        input_counts.append(repeated_df.count())
        return repeated_df.groupBy("key").agg(F.sum("n").alias("n"))

    df = make_df(
        large_spark,
        [*unique_rows, (0, 2), (0, 3), (None, 4), (None, 4)],
        key="bigint",
        n="bigint",
    )
    assert collect_sorted_rows(combine_repeated(df, ["key"], sum_by_key)) == [
        (None, 8),
        (0, 5),
        *unique_rows,
    ]
    assert input_counts == [4]
