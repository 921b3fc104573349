"""Facility graph analysis, with facilities as nodes and observed parcel moves as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.times import MICROS_PER_HOUR
from waybill.journeys.steps import dwell_micros, read_steps
from waybill.operators.flows import solve_flow
from waybill.operators.graphs import connected_components, shortest_paths
from waybill.operators.joins import join_lookup
from waybill.operators.sizing import HotKeys
from waybill.session import materialize
from waybill.sources.tables import FACILITIES, SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse

_ENDPOINT_COLUMNS = ("origin_facility_key", "dest_facility_key")


def _get_facility_moves(warehouse: Warehouse, hot: HotKeys | None = None) -> DataFrame:
    """Return each pair of consecutive scans at different facilities, with the elapsed time in ``micros``."""
    return (
        read_steps(warehouse, "facility_key", "scanned_at", hot=hot)
        .filter(F.col("facility_key") != F.col("next_facility_key"))
        .select("shipment_id", "facility_key", "next_facility_key", dwell_micros())
        .toDF("shipment_id", *_ENDPOINT_COLUMNS, "micros")
    )


def _build_edges(legs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Materialize the legs between known facilities as edges, with facility codes as ``source`` and ``target``."""
    return materialize(
        legs.transform(warehouse.join, "origin_facility_key", source="facility_code")
        .transform(warehouse.join, "dest_facility_key", target="facility_code")
        .drop(*_ENDPOINT_COLUMNS)
    )


def facility_rank(
    spark: SparkSession, source: str, *, damping: float = 0.85
) -> DataFrame:
    """Score each facility's centrality using PageRank, with edges weighted by move count."""
    warehouse = Warehouse(spark, source)
    edges = _build_edges(
        _get_facility_moves(warehouse)
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(F.count("*").alias("moves")),
        warehouse,
    )
    weight = (
        damping * F.col("moves") / F.sum("moves").over(Window.partitionBy("source"))
    )
    # Teleportation and dangling nodes both distribute rank uniformly, so they only rescale the unit-inflow solution.
    inflows = warehouse.read(FACILITIES).select(
        F.col("facility_code").alias("node"), F.lit(1.0).alias("flow")
    )
    flows = solve_flow(inflows, edges.withColumn("weight", weight))

    def sum_moves_by(endpoint: str, output_column: str) -> DataFrame:
        return edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("moves").alias(output_column)
        )

    score = F.col("flow") / flows.agg(F.sum("flow")).scalar()
    return (
        flows.join(sum_moves_by("target", "moves_in"), "node", "left")
        .join(sum_moves_by("source", "moves_out"), "node", "left")
        .select(
            F.col("node").alias("facility_code"),
            "moves_in",
            "moves_out",
            score.alias("score"),
        )
        .fillna(0, ["moves_in", "moves_out"])
    )


def fastest_routes(spark: SparkSession, source: str) -> DataFrame:
    """Find the fastest route over observed legs for each facility pair, alongside the direct leg's mean duration."""
    warehouse = Warehouse(spark, source)
    timed_moves = _get_facility_moves(warehouse).filter(F.col("micros") > 0)
    edges = _build_edges(
        timed_moves.groupBy(*_ENDPOINT_COLUMNS).agg(
            (F.avg("micros") / MICROS_PER_HOUR).alias("cost")
        ),
        warehouse,
    )
    best_paths = shortest_paths(edges).select("origin", "node", "total", "hops")
    direct_legs = edges.select("source", "target", "cost").toDF(
        "from_code", "to_code", "direct_hours"
    )
    return best_paths.toDF("from_code", "to_code", "best_hours", "min_legs").join(
        direct_legs, ["from_code", "to_code"], "left"
    )


def network_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of each carrier's network, labelled by their minimum facility code."""
    warehouse = Warehouse(spark, source)
    hot = warehouse.hot_parcels(warehouse.read(SCANS))
    shipment_carriers = warehouse.read(SHIPMENTS).select("shipment_id", "carrier_key")
    moves = join_lookup(
        _get_facility_moves(warehouse, hot), shipment_carriers, "shipment_id", hot=hot
    )
    legs = moves.select("carrier_key", *_ENDPOINT_COLUMNS).distinct()
    edges = _build_edges(warehouse.join(legs, "carrier_key", "carrier_code"), warehouse)
    component_size = (
        F.count("*").over(Window.partitionBy("carrier_code", "component")).cast("int")
    )
    return connected_components(edges, within=["carrier_code"]).select(
        "carrier_code",
        F.col("node").alias("facility_code"),
        "component",
        component_size.alias("component_size"),
    )
