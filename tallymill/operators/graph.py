"""Iterative graph algorithms built on joins and aggregations. State is checkpointed to scratch tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import (
    Dimension,
    get_broadcast_threshold,
    fits_broadcast,
    join_salted,
    join_star,
    join_dimension,
    measured,
)
from tallymill.operators.skew import HotKeys, find_hot_keys
from tallymill.storage.scratch import IterationState, materialize

_STEPS_PER_CHECKPOINT = 5
_BYTES_PER_NODE = 32


def page_rank(
    edges: DataFrame, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over distinct `(source, target, weight)` edges, returning `(node, score)`.

    Scores are initialized uniformly and sum to 1. Mass that an iteration loses to damping or to
    dangling nodes is redistributed uniformly.

    The redistributed mass is a sum over all nodes, so computing it directly would trigger an action per
    iteration. Because the update is linear, unit mass is instead propagated from every node step by
    step, and the scores are a weighted sum of those steps, with the weights computed at the end.
    """
    edges = materialize(edges)
    out_weights = measured(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    damped_weight = (F.col("weight") / F.col("outflow") * damping).alias("share")
    transitions = materialize(
        join_dimension(edges, out_weights, "source").select(
            F.col("source").alias("node"), "target", damped_weight
        )
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()

    steps = _propagate_mass(
        transitions, materialize(nodes.withColumn("mass", F.lit(1.0))), iterations
    )
    mass_by_step = dict(steps.groupBy("step").sum("mass").collect())
    step_weights = (
        _compute_step_weights(
            [mass_by_step.get(step, 0.0) for step in range(iterations + 1)]
        )
        if mass_by_step
        else [0.0]
    )
    return steps.groupBy("node").agg(
        F.sum(F.col("mass") * F.get(F.lit(step_weights), "step")).alias("score")
    )


def _propagate_mass(
    transitions: DataFrame, initial_mass: DataFrame, iterations: int
) -> DataFrame:
    """Propagate mass along the transitions, returning `(node, mass, step)` for every step including step 0."""
    # Identical null filters on every use of a step let Spark compute it once and reuse the shuffle exchange.
    transitions = drop_null_rows(transitions, "node", "target")
    transitions_fit_broadcast = fits_broadcast(transitions)
    broadcast_mass = (
        not transitions_fit_broadcast
        and initial_mass.count() * _BYTES_PER_NODE
        <= get_broadcast_threshold(transitions.sparkSession)
    )
    hot_keys = (
        HotKeys("node")
        if transitions_fit_broadcast or broadcast_mass
        else find_hot_keys(transitions, "node")
    )

    mass = initial_mass
    pending = []
    completed = [initial_mass.withColumn("step", F.lit(0))]
    for step in range(1, iterations + 1):
        contributions = join_salted(
            transitions,
            Dimension(F.broadcast(mass) if broadcast_mass else mass, "node"),
            hot_keys,
        )
        mass = contributions.groupBy(F.col("target").alias("node")).agg(
            F.sum(F.col("mass") * F.col("share")).alias("mass")
        )
        pending.append(mass.withColumn("step", F.lit(step)))
        if len(pending) == _STEPS_PER_CHECKPOINT or step == iterations:
            completed.append(materialize(reduce(DataFrame.unionByName, pending)))
            mass = completed[-1].filter(F.col("step") == step).drop("step")
            pending = []
    return reduce(DataFrame.unionByName, completed)


def _compute_step_weights(step_masses: Sequence[float]) -> list[float]:
    """Compute each step's weight in the final scores from the total mass remaining after each step.

    Every iteration adds a uniform amount to each node to restore the total to 1. Mass added
    k iterations before the end has propagated k steps.
    """
    weights: list[float] = []
    for _ in step_masses:
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, step_masses[1:])
        )
        weights.insert(0, (1 - propagated_mass) / step_masses[0])
    return weights


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of `(a, b)` edges, returning `(node, component)`.

    Each component is labelled with one of its nodes. Nodes with no edge to another node are omitted.

    Uses randomized contraction: each iteration merges every node into the lowest-hash node among itself and
    its neighbours. This removes a constant fraction of the nodes for any topology, so even a path graph takes
    a logarithmic number of iterations, each smaller than the last (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edge_state = IterationState()
    edges = edge_state.replace(_simplify_edges(edges))
    label_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(label_mappings)))
        leader_dims = [
            Dimension(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
            for endpoint in "ab"
        ]
        contracted_edges = (
            join_star(edges, leader_dims).select("a_leader", "b_leader").toDF("a", "b")
        )
        edges = edge_state.replace(_simplify_edges(contracted_edges))
        label_mappings.append(leaders)
    return (
        _compose_labels(label_mappings)
        if label_mappings
        else edges.toDF("node", "component")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        F.struct(F.col(node).alias("node"), F.col(candidate).alias("choice"))
        for node in "ab"
        for candidate in "ab"
    ]
    leader = F.min_by("choice", F.xxhash64(F.lit(seed), "choice"))
    return (
        edges.select(F.inline(F.array(*candidates)))
        .groupBy("node")
        .agg(leader.alias("component"))
    )


def _compose_labels(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-iteration label mappings into each node's final component label.

    Mappings small enough to broadcast are applied in order. Larger ones are composed in reverse, so
    that the first and largest is shuffled only once.
    """
    first_mapping, *later_mappings = label_mappings
    if all(map(fits_broadcast, later_mappings)):
        return reduce(_relabel, label_mappings)
    return _relabel(first_mapping, materialize(_compose_labels(later_mappings)))


def _relabel(labels: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = join_dimension(
        labels, leaders.toDF("component", "leader"), "component", "left"
    )
    return joined.select("node", F.coalesce("leader", "component").alias("component"))
