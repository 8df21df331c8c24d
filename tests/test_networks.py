"""Tests for co-occurrence counts, PageRank and connected components against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.operators import tiles
from tallymill.operators.cooccurrence import count_co_occurrences
from tallymill.operators.graph import connected_components, page_rank
from tallymill.plans.viewing.networks import (
    co_viewed_titles,
    shared_device_groups,
    title_flow_rank,
)
from tallymill.specs import load_specification
from tests.comparison import assert_meets_specification, run_sql
from tests.executions import shuffled_rows
from tests.tables import (
    make_df,
    read_rows,
    collect_sorted_rows,
    create_session,
    write_tables,
)


def count_pairs(baskets, min_count):
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= min_count}


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 8), min_size=1), min_size=1),
    st.integers(1, 4),
    st.sampled_from([1, 7, 999]),
)
def test_count_tile_matches_brute_force_for_any_batch_size(
    baskets, min_count, batch_size
):
    held_items = {0, 1, 2}
    entries = [
        [
            {"item": item, "held": int(item in held_items), "baskets": 99}
            for item in basket
        ]
        for basket in baskets
    ]
    tile = {
        "left_band": 1,
        "right_band": 1,
        "weight": 1,
        "min_count": min_count,
        "best": None,
    }
    rows = [
        tile | {"basket": basket_id, "left": items, "right": items}
        for basket_id, items in enumerate(entries)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "STEP", batch_size)
        actual = tiles.count_tile(pa.Table.from_pylist(rows)).to_pydict()
    expected = [
        (*pair, n)
        for pair, n in count_pairs(baskets, 1).items()
        if n + held_items.issuperset(pair) >= min_count
    ]
    assert sorted(zip(*actual.values())) == sorted(expected)


@pytest.mark.parametrize("min_count", [1, 3, 12])
def test_co_occurrences_with_popular_items_and_large_baskets(either_spark, min_count):
    rng = random.Random(2)
    items = [f"é{i}" for i in range(60)]
    baskets = [
        {"hit", "🎬", *rng.sample(items, rng.randrange(4))} for _ in range(150)
    ] + [set(items)] * 2
    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2 + [(None, "hit"), (1, None)]
    result_df = count_co_occurrences(
        make_df(either_spark, entries, b="int", i="string"),
        basket="b",
        item="i",
        min_count=min_count,
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, pair_count, item_counts[a], item_counts[b])
        for (a, b), pair_count in count_pairs(baskets, min_count).items()
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_basket_containing_all_items_is_not_exploded_into_pairs(spark):
    """Exploding basket -1 would produce 2 × 10¹⁰ pairs."""
    items_df = spark.range(200_000)
    pair_start = F.floor(F.col("id") / 2) * 2
    entries_df = items_df.select(
        F.explode(F.array(F.lit(-1), pair_start, pair_start + 1)).alias("basket"), "id"
    )
    assert (
        count_co_occurrences(
            entries_df, basket="basket", item="id", min_count=3
        ).count()
        == 100_000
    )


def test_tiles_return_only_top_k_candidate_pairs(spark):
    entries_df = spark.range(3 * 2000).select(
        (F.col("id") % 3).alias("basket"), F.floor(F.col("id") / 3).alias("item")
    )
    pairs = set(
        collect_sorted_rows(
            count_co_occurrences(
                entries_df, basket="basket", item="item", min_count=3, best=5
            ),
            "item_a",
            "item_b",
        )
    )
    assert {(a, b) for a in range(5) for b in range(a + 1, 2000)} <= pairs
    assert len(pairs) < 0.05 * 2000 * 1999 / 2


def test_pair_generation_for_large_baskets_is_distributed_across_tasks(
    large_spark, tmp_path
):
    large_spark.conf.set("spark.sql.shuffle.partitions", "24")
    rng = random.Random(4)
    rows = [
        {"member_id": member, "title_id": title}
        for member in range(5)
        for title in rng.sample(range(300), 200)
    ]
    data_dir = write_tables(tmp_path, viewings=rows)
    with shuffled_rows(large_spark) as shuffles:
        assert_meets_specification(
            co_viewed_titles(large_spark, data_dir), "co_viewed_titles", data_dir
        )
    fan_out_shuffles = [
        rows_per_task
        for rows_per_task in shuffles
        if sum(rows_per_task) > 2 * len(rows) and len(rows_per_task) == 24
    ]
    assert fan_out_shuffles and all(
        max(rows_per_task) < 0.12 * sum(rows_per_task)
        for rows_per_task in fan_out_shuffles
    )


def reference_page_rank(edges: Counter, iterations: int = 20) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass, contributions = (
            sum(scores[node] for node in nodes - set(out_weights)),
            Counter(),
        )
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores


@pytest.mark.parametrize(
    ("broadcast_bytes", "iterations"), [("10m", 20), ("300", 7), ("-1", 3), ("10m", 0)]
)
def test_page_rank_with_dangling_and_unreachable_nodes(
    spark, broadcast_bytes, iterations
):
    edges = Counter({(1, 2): 3, (1, 3): 1, (2, 1): 1, (4, 1): 2, (2, 5): 5, (6, 7): 1})
    session = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    )
    edges_df = make_df(
        session,
        [(*edge, weight) for edge, weight in edges.items()],
        source="int",
        target="int",
        weight="int",
    )
    assert dict(page_rank(edges_df, iterations=iterations).collect()) == pytest.approx(
        reference_page_rank(edges, iterations)
    )


def test_title_flow_rank_on_edge_case_data(large_spark, odd_data):
    latest_viewings = run_sql(odd_data, load_specification("latest_viewings"))
    columns = (
        latest_viewings.select(["member_id", "start", "viewing_id", "title_id"])
        .drop_null()
        .to_pydict()
    )
    transitions = pairwise(sorted(zip(*columns.values())))
    edges = Counter(
        (a[3], b[3]) for a, b in transitions if a[0] == b[0] and a[3] != b[3]
    )
    assert dict(title_flow_rank(large_spark, odd_data).collect()) == pytest.approx(
        reference_page_rank(edges), rel=1e-9
    )


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(500)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2000),
        (1, 0),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, a="bigint", b="bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(500)),
        set(range(1000, 1200)),
    ]


def reference_device_groups(data_dir):
    groups = []
    edges = {
        (row["member_id"], row["device_id"]) for row in read_rows(data_dir, "viewings")
    }
    for member, device in (edge for edge in edges if None not in edge):
        connected = [
            group for group in groups if member in group[0] or device in group[1]
        ]
        merged = {member}.union(*(group[0] for group in connected)), {device}.union(
            *(group[1] for group in connected)
        )
        groups = [group for group in groups if group not in connected] + [merged]
    return sorted(
        (member_id, min(members), len(members), len(devices))
        for members, devices in groups
        for member_id in members
    )


def test_device_groups_on_sample_data(spark, sample_data):
    assert collect_sorted_rows(
        shared_device_groups(spark, sample_data)
    ) == reference_device_groups(sample_data)


def test_device_groups_on_edge_case_data(large_spark, odd_data):
    assert collect_sorted_rows(
        shared_device_groups(large_spark, odd_data)
    ) == reference_device_groups(odd_data)


@pytest.mark.parametrize("query", [title_flow_rank, shared_device_groups])
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
