"""Connected components of a large sparse graph, using per-partition contraction and pointer jumping."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.corpus import checkpoint_step, group_totals
from waybill.llm.tasks import prepare_workers


def component_roots(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return ``node, root`` for the edges ``node, other``, where ``root`` is the component's minimum node.

    Roots have no row of their own. Edges are partitioned by their larger endpoint, so the root of a very large
    component is spread across all tasks and causes no skew.
    """
    prepare_workers(links.sparkSession)
    edges = checkpoint_step(
        links.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("root"),
        )
    )
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        partitioned = edges.withColumn(
            "part", F.pmod(F.xxhash64("node"), F.lit(n_partitions))
        )
        stars = checkpoint_step(
            partitioned.groupBy("part").applyInArrow(
                _contract_edges, "node long, root long"
            )
        )
        parents = group_totals(
            stars, "node", F.min("root").alias("above"), F.max("root").alias("highest")
        )
        grandparents = stars.join(
            parents.select(F.col("node").alias("root"), "above"), "root", "left"
        )
        multi_root_nodes = parents.filter(F.col("above") < F.col("highest")).select(
            "node"
        )
        if (
            grandparents.filter(F.col("above").isNotNull())
            .select("node")
            .union(multi_root_nodes)
            .count()
            == 0
        ):
            return checkpoint_step(stars.distinct())
        edges = grandparents.select("node", F.coalesce("above", "root").alias("root"))


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Contract each component into a star whose edges point directly to its minimum node."""
    nodes, endpoints = np.unique(
        np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "root": nodes[roots[is_child]]})
