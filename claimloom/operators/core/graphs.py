"""Iterative graph algorithms that materialize each iteration to shared storage."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimloom.functions.sql import aliased_exprs
from claimloom.operators.core.grouping import join_summary
from claimloom.sources.scratch import materialize


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent``.

    ``edges`` has one row per node with a parent. Nodes whose chain leads into a cycle are excluded.
    Pointer jumping doubles the distance covered in each iteration, so long chains need few iterations.
    """
    paths = materialize(
        edges.selectExpr("node", "parent AS reached", "1L AS depth", "false AS done")
    )
    resolved = paths.where("done")
    prev_unresolved_count = None
    unresolved_count = paths.count()
    # If any unresolved chain has a root, its node nearest that root resolves next, so no progress means only cycles remain.
    while unresolved_count not in (0, prev_unresolved_count):
        unresolved = paths.where("NOT done")
        next_hops = resolved.unionByName(unresolved).selectExpr(
            "node AS reached", "struct(reached, depth, done) AS onward"
        )
        paths = materialize(
            unresolved.join(next_hops, "reached", "left").selectExpr(
                "node",
                "coalesce(onward.reached, reached) AS reached",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.done, true) AS done",
            )
        )
        resolved = resolved.unionByName(paths.where("done"))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.where("NOT done").count()
    return resolved.selectExpr("node", "reached AS root", "depth")


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure of ``parent`` links, pairing each ``node`` with itself and every ``ancestor``."""
    paths = nodes.selectExpr("node", "array(node) AS path", "parent AS next")
    while True:
        next_hops = paths.selectExpr("node AS next", "struct(path, next) AS onward")
        paths = materialize(
            paths.join(next_hops, "next", "left")
            .selectExpr(
                "node",
                "coalesce(array_union(path, onward.path), path) AS path",
                "onward.next",
            )
            .selectExpr(
                "node", "path", "IF(array_contains(path, next), NULL, next) AS next"
            )
        )
        if paths.where("next IS NOT NULL").isEmpty():
            return paths.selectExpr("node", "explode(path) AS ancestor")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest node (``root``), given ``left``/``right`` edges.

    Alternates large-star and small-star steps (Kiveris et al. 2014). Neither adds edges, and each iteration halves
    chain lengths. Neighbours are only combined in a ``min`` aggregate, so components can be arbitrarily large.
    """
    oriented_edges = input_edges.selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS root"
    )
    edges = materialize(oriented_edges.where("node <> root").distinct())
    while not _is_star_forest(edges):
        large_star = join_summary(
            edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
        )
        large_star = large_star.selectExpr("node", "coalesce(lowest, root) AS root")
        small_star_input = join_summary(
            large_star, _min_neighbours(large_star), ["node"]
        )
        edges = materialize(
            small_star_input.selectExpr(
                "IF(root = lowest, node, root) AS node", "lowest AS root"
            ).distinct()
        )
    return edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Dangling nodes (no outgoing edges) distribute their score evenly to all nodes. Each iteration is one join and one
    aggregation, and observes the total score change during the write. Iteration stops once it is within ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(*aliased_exprs(outgoing="sum(weight)"))
    # A zero-weight self-loop on each node preserves its previous score through the aggregation.
    self_loops = join_summary(
        nodes.selectExpr("node AS source"), out_weights, ["source"]
    ).selectExpr(
        "source", "source AS node", "0D AS share", "outgoing IS NULL AS dead_end"
    )
    normalized_edges = join_summary(edges, out_weights, ["source"]).selectExpr(
        "source", "target", "weight / outgoing", "NULL"
    )
    transitions = materialize(self_loops.union(normalized_edges))
    node_count, dangling_count = transitions.selectExpr(
        "greatest(count(dead_end), 1)", "count_if(dead_end)"
    ).first()

    scores = nodes.select("node", F.lit(1 / node_count).alias("score"))
    dangling_mass = dangling_count / node_count
    delta = 1.0
    while delta > tolerance:
        base_score, observation = (
            1 - damping + damping * dangling_mass
        ) / node_count, Observation()
        scores = materialize(
            transitions.join(scores.withColumnRenamed("node", "source"), "source")
            .groupBy("node")
            .agg(
                (base_score + damping * F.expr("sum(score * share)")).alias("score"),
                *aliased_exprs(
                    previous="max(score) FILTER (WHERE dead_end IS NOT NULL)",
                    dead_end="max(dead_end)",
                ),
            )
            .observe(
                observation,
                *aliased_exprs(
                    stranded="sum(IF(dead_end, score, 0))",
                    change="sum(abs(score - previous))",
                ),
            )
            .select("node", "score")
        )
        dangling_mass, delta = (
            observation.get.get(metric) or 0.0 for metric in ("stranded", "change")
        )
    return scores


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_leaf)")
    return (
        endpoints.groupBy("end")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1 AS open"))
        .where("open")
        .count()
        == 0
    )
