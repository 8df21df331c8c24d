"""Tests for physical plan properties that results and timings cannot reveal on small data."""

from __future__ import annotations

import re

import pytest

from tallymill.plans.exports import completion, rankings
from tallymill.plans.ingest import loads
from tallymill.plans.retail import sales, totals
from tallymill.plans.text import counts
from tallymill.plans.viewing import catalogue, costs, integrity
from tallymill.sources.lines import read_lines
from tallymill.storage.scratch import materialize
from tallymill.storage.store import TableChange, Store
from tests.executions import executed_plans, scale_faults
from tests.tables import get_physical_plan


def test_sales_totals_split_lines_once_and_use_one_shuffle(spark, sample_data):
    plan = get_physical_plan(totals.sales_by_date_state(spark, sample_data))
    assert plan.count("regexp_extract_all(") == 1
    assert (
        plan.count("Exchange") == 1 and "partial_sum" in plan and "Python" not in plan
    )


@pytest.mark.parametrize(
    "load",
    [*loads.RETAIL_LOADS, *loads.VIEWING_LOADS],
    ids=lambda load: load.layout.name,
)
def test_wide_record_codegen_stays_within_jit_method_size_limit(
    spark, sample_data, load, capsys
):
    load.accepted(read_lines(spark, sample_data, load.layout.feed.table)).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_ranking_pushes_down_file_filters_and_avoids_full_sort(spark, sample_data):
    plan = get_physical_plan(rankings.top_titles_by_hours(spark, sample_data))
    assert (
        "StringStartsWith(file_name,viewings)" in plan
        and "StringStartsWith(file_name,titles)" in plan
    )
    assert "TakeOrderedAndProject(limit=100" in plan and "SinglePartition" not in plan


def test_group_ranking_applies_limit_before_shuffle(spark, sample_data):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(sales.top_products_per_state(spark, sample_data)),
    )


@pytest.mark.parametrize(
    "query",
    [
        counts.words_by_frequency,
        costs.film_cost_ratings,
        catalogue.catalogue_concentration,
    ],
)
def test_global_sorts_avoid_single_partition(spark, sample_data, query):
    with executed_plans(spark) as plans:
        query(spark, sample_data).collect()
    assert len(plans) > 1 and not any("SinglePartition" in plan for plan in plans)


@pytest.mark.parametrize(
    "gather",
    [
        lambda df: df.repartition(1),
        lambda df: df.coalesce(1),
        lambda df: df.selectExpr("row_number() OVER (ORDER BY id) AS id"),
    ],
    ids=["repartition", "coalesce", "window"],
)
def test_plan_checks_detect_single_partition_in_scratch_and_store_writes(spark, gather):
    df = spark.range(100, numPartitions=4)
    for write in (
        materialize,
        lambda result_df: Store(spark).commit(
            TableChange("a", df), TableChange("b", result_df)
        ),
    ):
        with executed_plans(spark) as plans:
            write(gather(df))
        assert set().union(*map(scale_faults, plans)) == {"one task"}


@pytest.mark.parametrize("query", [completion.completion_rate_by_genre_country])
def test_completion_rates_parse_each_file_once_and_never_sort_viewings(
    spark, sample_data, query
):
    with executed_plans(spark) as plans:
        query(spark, sample_data).collect()
    for kind in ("viewings", "titles", "members"):
        assert (
            sum(plan.count(f"StringStartsWith(file_name,{kind})") for plan in plans)
            == 1
        )
    assert not any(
        re.search(r"SortAggregate\nInput.*member_id.*viewing_id", plan)
        for plan in plans
    )


def test_viewings_are_aggregated_before_joining_titles(large_spark, sample_data):
    plan = get_physical_plan(catalogue.hours_by_any_genre(large_spark, sample_data))
    assert "ReadSchema: struct<title_id:bigint,watch_seconds:double>" in plan
    assert re.search(
        r"SortMergeJoin.*HashAggregate\(keys=\[title_id#\d+L\], functions=\[partial_sum",
        plan,
        re.DOTALL,
    )


def test_unmatched_keys_are_counted_before_the_join(large_spark, sample_data):
    plan = get_physical_plan(integrity.unmatched_viewing_keys(large_spark, sample_data))
    assert plan.index("SortMergeJoin") < plan.index("partial_count")
