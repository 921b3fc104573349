"""Dwell time reports: facility percentiles, scan transitions and SLA breach attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.parcels import is_sla_breached, sla_micros, transit_micros
from waybill.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from waybill.journeys.steps import SCAN_ORDER, dwell_micros, read_steps, with_next_scan
from waybill.operators.joins import join_lookup, join_sparse
from waybill.operators.percentiles import exact_percentiles
from waybill.operators.sizing import materialize_if_large
from waybill.sources.tables import SCANS, SHIPMENTS
from waybill.sources.warehouse import Warehouse


def facility_dwell_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact dwell time percentiles by facility and scan type to identify bottlenecks."""
    warehouse = Warehouse(spark, source)
    group_cols = ["facility_key", "scan_type"]
    steps = read_steps(warehouse, *group_cols, "scanned_at")
    dwell_times = materialize_if_large(
        steps.select(*group_cols, dwell_micros().alias("dwell")).filter(
            F.col("dwell") >= 0
        )
    )
    dwell_stats = exact_percentiles(
        dwell_times, group_cols, "dwell", MICROS_PER_MINUTE, median=0.5, p95=0.95
    )
    stat_cols_by_alias = {
        "avg_hours": "mean",
        "median_hours": "median",
        "p95_hours": "p95",
        "max_hours": "maximum",
    }
    return warehouse.join(dwell_stats, "facility_key", "facility_code").select(
        "facility_code",
        "scan_type",
        F.col("observations").alias("dwells"),
        *(
            (F.col(micros_col) / MICROS_PER_HOUR).alias(alias)
            for alias, micros_col in stat_cols_by_alias.items()
        ),
    )


def scan_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Report the count, share and average duration of transitions between scan types for each carrier."""
    warehouse = Warehouse(spark, source)
    hot_keys = warehouse.hot_parcels(warehouse.read(SCANS))
    steps = read_steps(warehouse, "scan_type", "scanned_at", hot=hot_keys).filter(
        F.col("next_scan_type").isNotNull()
    )
    transitions = (
        join_lookup(
            steps,
            warehouse.read(SHIPMENTS).select("shipment_id", "carrier_key"),
            "shipment_id",
            hot=hot_keys,
        )
        .groupBy(
            "carrier_key",
            F.col("scan_type").alias("from_type"),
            F.col("next_scan_type").alias("to_type"),
        )
        .agg(
            F.count("*").alias("transitions"),
            (F.avg(dwell_micros()) / MICROS_PER_HOUR).alias("avg_hours"),
        )
        .transform(warehouse.join, "carrier_key", "carrier_code")
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("carrier_code", "from_type")
    )
    return transitions.select(
        "carrier_code",
        "from_type",
        "to_type",
        "transitions",
        share.alias("share"),
        "avg_hours",
    )


def breach_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each SLA breach to the facility and scan type with the parcel's longest dwell time."""
    warehouse = Warehouse(spark, source)
    breaches = materialize_if_large(
        warehouse.read(SHIPMENTS)
        .transform(warehouse.join, "service_key", "sla_hours")
        .filter(is_sla_breached())
        .select("shipment_id", (transit_micros() - sla_micros()).alias("excess"))
    )
    scans = warehouse.read(SCANS)
    hot_keys = warehouse.hot_parcels(scans)
    dwell_desc_order = F.struct(-F.col("wait"), *SCAN_ORDER)
    return (
        with_next_scan(
            join_sparse(scans, breaches, "shipment_id", hot=hot_keys),
            "scanned_at",
            hot=hot_keys,
        )
        .withColumn("wait", dwell_micros())
        .filter(F.col("wait").isNotNull())
        .groupBy("shipment_id")
        .agg(
            F.min_by(
                F.struct("facility_key", "scan_type", "wait", "excess"),
                dwell_desc_order,
            ).alias("charged")
        )
        .select("charged.*")
        .groupBy("facility_key", "scan_type")
        .agg(
            F.count("*").alias("breaches"),
            F.sum(F.col("wait") / MICROS_PER_HOUR).alias("wait_hours"),
            F.sum(F.col("excess") / MICROS_PER_HOUR).alias("excess_hours"),
        )
    )
