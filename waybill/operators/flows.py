"""GMRES solver (Saad and Schultz 1986) for linear systems expressed as flow along the edges of a graph.

Fixed-point iteration converges very slowly when the graph has a nearly closed cycle. GMRES instead adds a Krylov basis
vector per iteration and picks the linear combination that minimises the residual. The basis stays distributed, with
one row per node. Only the inner products, a few scalars per iteration, are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.graphs import with_self_loops
from waybill.operators.sizing import is_small
from waybill.session import materialize

# Each iteration propagates the flow this many hops in one query plan, so fewer iterations are materialized.
_HOPS = 4


def solve_flow(
    inflows: DataFrame, edges: DataFrame, tolerance: float = 1e-14
) -> DataFrame:
    """Solve ``x[target] = inflow[target] + sum(weight * x[source])`` for each column of ``inflows`` except ``node``.

    Flow must decay to zero under repeated propagation, however slowly, and both endpoints of every edge must be in
    ``inflows``. ``tolerance`` bounds the residual relative to the norm of the solution.
    """
    measures = [name for name in inflows.columns if name != "node"]
    adjacency = with_self_loops(
        edges.select("source", "target", "weight"), inflows.select("node").distinct()
    )
    if is_small(adjacency):
        # All hops in an iteration reuse the same broadcast.
        adjacency = F.broadcast(adjacency)
    cast_inflows = inflows.select(
        "node", *(F.col(name).cast("double") for name in measures)
    )
    flows = cast_inflows.unpivot("node", measures, "measure", "flow").withColumn(
        "kept", F.array("flow")
    )

    # With M as the one-hop matrix, the system is x = (1 + M + M^2 + ...) inflow + M^_HOPS x. The first term is the
    # initial basis vector.
    for _ in range(_HOPS - 1):
        flows = _propagate_flow(flows, adjacency).withColumn(
            "flow", F.col("flow") + F.col("kept")[0]
        )
    solution = _minimise_residual(
        flows.withColumn("kept", F.array("flow")), adjacency, tolerance
    )
    return solution.groupBy("node").pivot("measure", measures).sum("flow")


def _propagate_flow(flows: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Propagate ``flow`` one hop along the edges, preserving each node's ``kept`` array."""
    return (
        flows.join(adjacency, F.col("node") == F.col("source"))
        .groupBy(F.col("target").alias("node"), "measure")
        .agg(
            F.coalesce(F.sum(F.col("weight") * F.col("flow")), F.lit(0.0)).alias(
                "flow"
            ),
            F.flatten(F.collect_list(F.when(F.col("own"), F.col("kept")))).alias(
                "kept"
            ),
        )
    )


def _minimise_residual(
    state: DataFrame, adjacency: DataFrame, tolerance: float
) -> DataFrame:
    """Run GMRES to convergence and return the solution in the ``flow`` column.

    In ``state``, ``kept`` holds the basis vectors and ``flow`` must equal the last of them.
    """
    # The Gram matrix holds the basis inner products. The Hessenberg matrix expresses each earlier basis vector, after
    # propagation, as a linear combination of the basis.
    gram = np.empty((0, 0))
    hessenberg = np.empty((1, 0))
    while True:
        for _ in range(_HOPS):
            state = _propagate_flow(state, adjacency)
        state = materialize(state)
        basis_products, flow_products = _inner_products(state, len(hessenberg))
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = basis_products

        norms = np.sqrt(gram.diagonal())
        identity = np.identity(len(gram))
        system = (identity[:, :-1] - hessenberg) * norms[:, None] / norms[:-1]
        coeffs = np.linalg.lstsq(system, norms[0] * identity[0], rcond=-1)[0]
        if np.linalg.norm(
            norms[0] * identity[0] - system @ coeffs
        ) <= tolerance * np.linalg.norm(coeffs):
            return state.withColumn(
                "flow", _linear_combination(F.col("kept"), [*coeffs / norms[:-1], 0])
            )
        if not norms[-1] > tolerance / 100:
            raise ArithmeticError(
                "The flow does not die out, so the system has no solution."
            )

        # The next basis vector is the component of the flow orthogonal to the current basis.
        projection = (
            np.linalg.solve(gram / np.outer(norms, norms), flow_products / norms)
            / norms
        )
        hessenberg = np.pad(hessenberg, (0, 1))
        hessenberg[:, -1] = [*projection, norms[-1]]
        basis_vector = _linear_combination(
            F.array_append("kept", F.col("flow")), np.append(-projection, 1) / norms[-1]
        )
        state = state.withColumn("flow", basis_vector).withColumn(
            "kept", F.array_append("kept", F.col("flow"))
        )


def _inner_products(state: DataFrame, basis_size: int) -> np.ndarray:
    """Return each basis vector's inner product with the last basis vector (row 0) and with ``flow`` (row 1)."""
    vectors = F.element_at("kept", -1), F.col("flow")
    sums = state.agg(
        *(
            F.sum(F.col("kept")[index] * vector)
            for vector in vectors
            for index in range(basis_size)
        )
    )
    return np.reshape([total or 0.0 for total in sums.first()], (2, basis_size))


def _linear_combination(values: Column, coeffs) -> Column:
    products = F.zip_with(
        values,
        F.lit([float(coeff) for coeff in coeffs]),
        lambda value, coeff: value * coeff,
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
