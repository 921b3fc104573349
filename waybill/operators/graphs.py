"""Iterative graph algorithms over an ``edges`` DataFrame with ``source`` and ``target`` columns.

Each iteration joins the state to the edges and aggregates by target. Self-loops carry each node's own state forward,
so an iteration reads the state only once and several iterations fit in one query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.session import materialize

_CHECKPOINT_INTERVAL = 4


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until no row is marked ``changed``, truncating the lineage periodically."""
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            state = step(state)
        state = materialize(state)
        if state.filter("changed").isEmpty():
            return state.drop("changed")


def with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop for each ``node`` to ``edges``, flagged by the ``own`` column."""
    self_loops = nodes.withColumns(
        {"source": F.col("node"), "target": F.col("node"), "own": F.lit(True)}
    ).drop("node")
    return materialize(
        edges.withColumn("own", F.lit(False)).unionByName(
            self_loops, allowMissingColumns=True
        )
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``total`` cost and minimum ``hops`` from each ``origin`` to every other reachable ``node``.

    Each edge's ``cost`` must be positive. Only paths that improved in one iteration are extended in the next.
    """
    adjacency = with_self_loops(
        edges, edges.select(F.col("target").alias("node")).distinct()
    )
    is_self_loop = F.col("own")

    def relax_edges(paths: DataFrame) -> DataFrame:
        join_condition = (
            (F.col("node") == F.col("source"))
            & (is_self_loop | F.col("changed"))
            & (F.col("target") != F.col("origin"))
        )
        min_cost = F.min(F.col("total") + F.coalesce("cost", F.lit(0)))
        return (
            paths.join(adjacency, join_condition)
            .groupBy("origin", F.col("target").alias("node"))
            .agg(
                min_cost.alias("total"),
                F.min(F.col("hops") + (~is_self_loop).cast("int")).alias("hops"),
                (
                    ~min_cost.eqNullSafe(F.min(F.when(is_self_loop, F.col("total"))))
                ).alias("changed"),
            )
        )

    initial_paths = edges.select("source", "target", "cost", F.lit(1), F.lit(True))
    return _iterate_until_converged(
        initial_paths.toDF("origin", "node", "total", "hops", "changed"), relax_edges
    )


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, treating edges as undirected.

    The ``within`` columns partition the edges into independent graphs.
    """
    forward_edges = edges.select(*within, "source", "target")
    undirected_edges = forward_edges.union(
        edges.select(*within, "target", "source")
    ).distinct()
    adjacency = with_self_loops(
        undirected_edges,
        undirected_edges.select(*within, F.col("source").alias("node")).distinct(),
    )

    def propagate_labels(labels: DataFrame) -> DataFrame:
        min_label = F.min("component")
        return (
            labels.join(
                adjacency.withColumnRenamed("source", "node"), [*within, "node"]
            )
            .groupBy(*within, F.col("target").alias("node"))
            .agg(
                min_label.alias("component"),
                (min_label < F.min(F.when(F.col("own"), F.col("component")))).alias(
                    "changed"
                ),
            )
        )

    initial_labels = adjacency.filter("own").select(
        *within, F.col("source").alias("node"), F.col("source").alias("component")
    )
    return _iterate_until_converged(initial_labels, propagate_labels)
