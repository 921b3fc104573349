"""Point-in-time reports that compare dimension values as of shipping time with their current values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum
from waybill.functions.parcels import is_sla_breached
from waybill.functions.times import utc_month
from waybill.loading.customers import get_valid_changes
from waybill.loading.versioned import build_service_history
from waybill.operators.history import as_of_join
from waybill.operators.joins import join_lookup
from waybill.operators.sizing import NO_HOT_KEYS, is_small, materialize_if_large
from waybill.sources.tables import CUSTOMERS, LANDED_CUSTOMERS, SHIPMENTS
from waybill.sources.warehouse import Warehouse


def versioned_sla_breaches(spark: SparkSession, source: str) -> DataFrame:
    """Count breaches of the SLA in effect at shipping time and of the current SLA, per service and month."""
    warehouse = Warehouse(spark, source)
    sla_history = build_service_history(warehouse).select(
        F.col("service_key").alias("promised_for"),
        "valid_from",
        "valid_to",
        F.col("sla_hours").alias("hours_then"),
    )
    shipped_at = F.col("shipped_at")
    join_condition = (
        (F.col("service_key") == F.col("promised_for"))
        & (shipped_at >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (shipped_at < F.col("valid_to")))
    )
    breached_current = is_sla_breached()
    breached_historical = F.coalesce(is_sla_breached("hours_then"), breached_current)
    return (
        warehouse.read(SHIPMENTS)
        .filter(F.col("delivered_at").isNotNull())
        .transform(warehouse.join, "service_key", "service_code", "sla_hours")
        .join(
            F.broadcast(sla_history) if is_small(sla_history) else sla_history,
            join_condition,
            "left",
        )
        .groupBy("service_code", utc_month("shipped_at").alias("month"))
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(breached_historical).alias("breaches_then"),
            F.count_if(breached_current).alias("breaches_today"),
            F.count_if(breached_historical != breached_current).alias(
                "verdicts_changed"
            ),
        )
    )


def spend_by_historic_segment(spark: SparkSession, source: str) -> DataFrame:
    """Attribute monthly spend to each merchant's segment as of shipping time, alongside its stored segment."""
    warehouse = Warehouse(spark, source)
    changes = get_valid_changes(warehouse.read(LANDED_CUSTOMERS))
    segments = changes.select(
        "customer_code", "changed_at", "change_id", "segment"
    ).distinct()
    customer_keys = warehouse.read(CUSTOMERS).select("customer_code", "customer_key")
    segment_history = materialize_if_large(
        join_lookup(segments, customer_keys, "customer_code").drop("customer_code")
    )
    shipments = warehouse.read(SHIPMENTS).select(
        "customer_key", "shipped_at", "shipment_id", "shipping_cost"
    )
    return (
        as_of_join(
            shipments,
            segment_history,
            "customer_key",
            ["shipped_at", "shipment_id"],
            ["changed_at", "change_id"],
        )
        .groupBy(
            "customer_key",
            utc_month("shipped_at").alias("month"),
            F.col("event.segment").alias("changed_to"),
        )
        .agg(F.count("*").alias("shipments"), money_sum("shipping_cost").alias("spend"))
        .transform(
            warehouse.join, "customer_key", stored_segment="segment", hot=NO_HOT_KEYS
        )
        .groupBy(
            "month",
            "stored_segment",
            F.coalesce("changed_to", "stored_segment").alias("segment_then"),
        )
        .agg(
            F.sum("shipments").alias("shipments"),
            F.count_distinct("customer_key").alias("merchants"),
            money_sum("spend").alias("spend"),
        )
    )
