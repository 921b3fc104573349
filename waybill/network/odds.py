"""Model parcel journeys as an absorbing Markov chain over (facility, scan type) states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.journeys.steps import SCAN_ORDER
from waybill.operators.flows import solve_flow
from waybill.operators.ordered import Next, RunningSum, with_window_measures
from waybill.session import materialize
from waybill.sources.tables import SCANS
from waybill.sources.warehouse import Warehouse

_STATE = ("facility_key", "scan_type")
_NEXT_STATE = ("next_facility_key", "next_scan_type")


def _state_name(facility_column: str, scan_type_column: str) -> Column:
    return F.concat(F.col(facility_column).cast("string"), F.lit(":"), scan_type_column)


def delivery_odds_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the delivery probability and expected remaining scans for each (facility, scan type) state.

    A journey ends at its first delivery scan. Journeys that end without one count as failures.
    """
    delivered_flag = (F.col("scan_type") == "delivered").cast("int")
    steps = with_window_measures(
        Warehouse(spark, source).read(SCANS).drop("scanned_at"),
        "shipment_id",
        SCAN_ORDER,
        deliveries=RunningSum(delivered_flag),
        next_facility_key=Next("facility_key"),
        next_scan_type=Next("scan_type"),
    )
    steps_to_delivery = steps.filter(F.col("deliveries") == delivered_flag)
    transitions = materialize(
        steps_to_delivery.groupBy(*_STATE, *_NEXT_STATE).agg(
            F.count("*").alias("scans")
        )
    )

    states = (
        transitions.groupBy(*_STATE)
        .agg(F.sum("scans").alias("scans"))
        .withColumn("node", _state_name(*_STATE))
    )
    # A state's probability is a weighted sum over its successors, so edges are the reverse of the transitions.
    edges = (
        transitions.filter(delivered_flag == 0)
        .select(
            _state_name(*_NEXT_STATE).alias("source"),
            _state_name(*_STATE).alias("target"),
            (F.col("scans") / F.sum("scans").over(Window.partitionBy(*_STATE))).alias(
                "weight"
            ),
        )
        .filter(F.col("source").isNotNull())
    )
    estimates = solve_flow(
        states.select(
            "node",
            delivered_flag.alias("p_delivered"),
            F.lit(1).alias("expected_scans"),
        ),
        edges,
    )
    # Clamp values that floating-point error may have pushed slightly out of range.
    clamped_columns = {
        "p_delivered": F.greatest(F.least("p_delivered", F.lit(1.0)), delivered_flag),
        "expected_scans": F.when(
            delivered_flag == 0, F.greatest("expected_scans", F.lit(1.0))
        ).otherwise(1.0),
    }
    return states.join(estimates, "node").drop("node").withColumns(clamped_columns)
