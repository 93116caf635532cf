"""Graph algorithms implemented as iterative joins over edges (``src``, ``dst``), run to convergence.

Each iteration is materialized to a scratch table, which truncates the lineage and survives executor loss. Only
the few metrics needed to control the loop are collected with each write.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from faremart.operators.joins import (
    broadcast_if_small,
    estimate_size_bytes,
    materialize_join_side,
)
from faremart.schemas import MONEY_TOTAL_TYPE
from faremart.sources.scratch import IterationStore, materialize, materialize_measured

_STEPS_PER_PASS = 8


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def _initial_label() -> Column:
    """Build a node's initial label. Labels sort by hash so that node naming cannot slow down propagation."""
    return struct(xxhash64("node").alias("hash"), "node").alias("label")


def _iterate_until_converged(
    labels: DataFrame, update_labels: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``update_labels`` until every ``label`` equals its previous value, ``earlier``."""
    iterations = IterationStore(labels.sparkSession)
    while True:
        labels, metrics = iterations.store(
            update_labels(labels), changed=expr("count_if(label != earlier)")
        )
        labels = labels.drop("earlier")
        if not metrics["changed"]:
            return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by one member node. Edge direction is ignored.

    Each node takes the minimum label among its neighbours and its parent (the node its label points to), and
    propagates it to that parent. Whole groups merge at once, so the iteration count is logarithmic in chain length.
    """
    undirected_edges = materialize(
        edges.select("src", "dst").union(_reverse_edges(edges)).distinct()
    )

    def update_labels(labels: DataFrame) -> DataFrame:
        self_and_parent_edges = labels.selectExpr(
            "explode(array(node, label.node))", "node"
        )
        messages = undirected_edges.union(self_and_parent_edges).join(
            labels.withColumnRenamed("node", "src"), "src"
        )
        min_labels = messages.groupBy("dst").agg(
            expr("min(label) AS label"), expr("min(if(src = dst, label, NULL)) AS own")
        )
        return (
            min_labels.withColumn("node", explode(array("dst", "own.node")))
            .groupBy("node")
            .agg(
                expr("min(label) AS label"),
                expr("min(if(node = dst, own, NULL)) AS earlier"),
            )
        )

    labels = _iterate_until_converged(
        _get_nodes(undirected_edges).select("node", _initial_label()), update_labels
    )
    return labels.selectExpr("node", "label.node AS component")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum-label ``ancestor`` and minimum-label ``descendant``.

    Uses pointer jumping: a node receives labels from its predecessors and from a ``far`` node, whose distance
    doubles with each iteration.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
    )
    endpoints = bidirectional_edges.selectExpr(
        "forward", "stack(2, dst, src, src, NULL) AS (node, predecessor)"
    )
    initial_labels = endpoints.groupBy("forward", "node").agg(
        _initial_label(), expr("coalesce(min(predecessor), node) AS far")
    )

    def update_labels(labels: DataFrame) -> DataFrame:
        self_and_jump_edges = labels.selectExpr(
            "forward", "stack(2, node, node, false, far, node, true)"
        )
        message_edges = bidirectional_edges.withColumn("is_far", lit(False)).union(
            self_and_jump_edges
        )
        return (
            message_edges.join(
                labels.withColumnRenamed("node", "src"), ["forward", "src"]
            )
            .groupBy("forward", col("dst").alias("node"))
            .agg(
                expr("min(label) AS label"),
                expr("min(if(is_far, far, NULL)) AS far"),
                expr("min(if(src = dst, label, NULL)) AS earlier"),
            )
        )

    labels_by_node = _iterate_until_converged(initial_labels, update_labels).groupBy(
        "node"
    )
    return labels_by_node.agg(
        max_by("label.node", "forward").alias("ancestor"),
        min_by("label.node", "forward").alias("descendant"),
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its strongly connected ``component``.

    Nodes joined by reciprocal edges are contracted first, which collapses most of a route network. A remaining
    node whose minimum-label ancestor and descendant are the same belongs to that node's component. Members of a
    component share both labels, so edges between nodes with different labels can be dropped. This repeats on the
    remaining subgraph.
    """
    edges = edges.select("src", "dst")
    reciprocal_edges = edges.intersect(_reverse_edges(edges)).union(
        _get_nodes(edges).select("node", "node")
    )
    membership = connected_components(reciprocal_edges).toDF("member", "node")
    contracted_edges = edges.join(membership.toDF("src", "from_node"), "src").join(
        membership.toDF("dst", "to_node"), "dst"
    )
    remaining = (
        contracted_edges.selectExpr("from_node AS src", "to_node AS dst")
        .filter("src != dst")
        .distinct()
    )

    label_cols = ("ancestor", "descendant")
    assigned = membership.selectExpr("node", "node AS component").limit(0)
    while True:
        remaining, metrics = materialize_measured(
            remaining.select("src", "dst"), edges=count("*")
        )
        if not metrics["edges"]:
            break
        labels = _propagate_min_labels(remaining)
        assigned = assigned.union(
            labels.filter("ancestor = descendant").select("node", "ancestor")
        )
        unassigned = labels.filter("ancestor != descendant")
        edges_from_unassigned = remaining.join(
            unassigned.toDF("src", *label_cols), "src"
        )
        remaining = edges_from_unassigned.join(
            unassigned.toDF("dst", *label_cols), ["dst", *label_cols]
        )
    return membership.join(assigned, "node", "left").selectExpr(
        "member AS node", "coalesce(component, node) AS component"
    )


def find_cheapest_paths(legs: DataFrame) -> DataFrame:
    """Compute all-pairs cheapest paths over positively priced legs: the minimum ``price``, its ``legs``, and ``hops``.

    ``hops`` is the fewest legs at any price. Once all optimal paths of up to n legs are known, a longer one must
    start with one of exactly n legs, so only that frontier is extended. A large frontier is extended by one leg.
    A small one is extended by whole known paths, which doubles n and converges quickly on long chains.
    """
    one = lit(1)
    direct_paths = legs.select(
        "src",
        "dst",
        col("price").cast(MONEY_TOTAL_TYPE),
        one.alias("legs"),
        one.alias("hops"),
    )

    def has_length(length: int) -> Column:
        return (col("legs") == length) | (col("hops") == length)

    def build_metrics(paths: DataFrame, length: int) -> dict[str, Column]:
        return {
            "frontier": count_if(has_length(length)),
            "size": estimate_size_bytes(paths),
        }

    direct_paths, direct_metrics = materialize_measured(
        direct_paths, **build_metrics(direct_paths, 1)
    )
    iterations = IterationStore(legs.sparkSession)
    best_paths = direct_paths
    metrics = direct_metrics
    known_length = 1
    while metrics["frontier"]:
        if metrics["frontier"] <= direct_metrics["frontier"]:
            extensions = broadcast_if_small(best_paths, metrics["size"])
            added_length = known_length
        else:
            extensions = broadcast_if_small(direct_paths, direct_metrics["size"])
            added_length = 1
        frontier = best_paths.filter(has_length(known_length))
        extended = frontier.alias("a").join(
            extensions.alias("b"), expr("a.dst = b.src AND a.src != b.dst")
        )
        candidates = extended.selectExpr(
            "a.src",
            "b.dst",
            f"CAST(a.price + b.price AS {MONEY_TOTAL_TYPE})",
            "a.legs + b.legs",
            "a.hops + b.hops",
        )
        merged = (
            best_paths.union(candidates)
            .groupBy("src", "dst")
            .agg(
                F.min(struct("price", "legs")).alias("cheapest"),
                F.min("hops").alias("hops"),
            )
        )
        known_length += added_length
        merged = merged.select("src", "dst", "cheapest.*", "hops")
        best_paths, metrics = iterations.store(
            merged, **build_metrics(merged, known_length)
        )
    return best_paths


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, using the edges' ``weight``. Scores sum to 1.

    Dangling nodes distribute their score uniformly, just as teleportation does, so the scores are proportional
    to the solution of x = 1 + damping * (incoming contributions), which needs no global sum per step.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    damped_weight = damping * col("weight") / col("outgoing")
    weighted_edges = edges.join(out_weights, "src").select(
        "src", "dst", damped_weight, lit(False)
    )
    # Zero-weight self-loops keep every node, and its previous ranks, in each step's result.
    self_loops = _get_nodes(edges).select("node", "node", lit(0.0), lit(True))
    transitions = materialize_join_side(
        weighted_edges.union(self_loops).toDF("src", "dst", "share", "is_keeper")
    )

    ranks = _get_nodes(edges).select(col("node").alias("src"), lit(1.0).alias("x0"))
    iterations = IterationStore(edges.sparkSession)
    extrapolating = True
    last_change = float("inf")
    while True:
        iterates, metrics = _run_power_iterations(iterations, transitions, ranks)
        if (metrics["error"] or 0.0) <= tolerance:
            score = col(f"x{_STEPS_PER_PASS}") / lit(metrics["total"])
            return iterates.select(col("src").alias("node"), score.alias("score"))
        # Each plain step shrinks the change by at least the damping factor. Extrapolate only while converging faster.
        extrapolating = (
            extrapolating and metrics["change"] < last_change * damping**_STEPS_PER_PASS
        )
        last_change = metrics["change"]
        next_rank = (
            _extrapolate_ranks(metrics["products"])
            if extrapolating
            else col(f"x{_STEPS_PER_PASS}")
        )
        ranks = iterates.select("src", next_rank.alias("x0"))


def _run_power_iterations(
    iterations: IterationStore, transitions: DataFrame, ranks: DataFrame
) -> tuple[DataFrame, dict]:
    """Run several power iteration steps from ``x0`` in one job, storing the iterates as ``x1``, ``x2`` and so on."""
    steps = range(_STEPS_PER_PASS)
    for step in steps:
        previous_ranks = [
            expr(f"max(CASE WHEN is_keeper THEN x{i} END) AS x{i}")
            for i in range(step + 1)
        ]
        next_rank = expr(f"1 + sum(share * x{step}) AS x{step + 1}")
        ranks = (
            ranks.join(transitions, "src")
            .groupBy(col("dst").alias("src"))
            .agg(*previous_ranks, next_rank)
        )
    deltas = [f"(x{step + 1} - x{step})" for step in steps]
    iterates, metrics = iterations.store(
        ranks,
        error=expr(f"max(abs({deltas[-1]} / x{_STEPS_PER_PASS}))"),
        change=expr(f"sum(abs({deltas[-1]}))"),
        total=F.sum(f"x{_STEPS_PER_PASS}"),
        **{
            f"product_{i}_{j}": expr(f"sum({deltas[i]} * {deltas[j]})")
            for i in steps
            for j in range(i + 1)
        },
    )
    products = [
        [metrics[f"product_{max(i, j)}_{min(i, j)}"] for j in steps] for i in steps
    ]
    return iterates, metrics | {"products": products}


def _extrapolate_ranks(products: list[list[float]]) -> Column:
    """Combine the latest iterates to minimize the residual (reduced rank extrapolation), clamped to at least 1."""
    gram = np.array(products)
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-13 * np.eye(len(gram)), scale
    )
    extrapolated = sum(
        col(f"x{step + 1}") * float(weight)
        for step, weight in enumerate(weights / weights.sum())
    )
    return greatest(extrapolated, lit(1.0))
