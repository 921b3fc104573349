"""Parcel lookups by tracking number. Numbers are user-entered and come with no date for partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import coalesce_zero
from waybill.functions.parcels import is_sla_breached, normalize_tracking_number
from waybill.operators.history import as_of_join
from waybill.operators.joins import join_lookup, prefilter_for_join
from waybill.operators.sizing import NO_HOT_KEYS, materialize_if_large
from waybill.sources.tables import CARRIERS, SCANS, SHIPMENTS, TRACKING_REQUESTS, Table
from waybill.sources.warehouse import Warehouse

PARCELS_BY_NUMBER = Table(
    "parcels_by_number", sort_by=("tracking_number",), bloom_on="tracking_number"
)

_RESULT_COLUMNS = (
    "shipment_id",
    "tracking_number",
    "status",
    "shipped_at",
    "delivered_at",
    "carrier_code",
)


def with_shipment_id(df: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add the lowest ``shipment_id`` matching each row's ``tracking_number``, or null if there is no match."""
    candidates = prefilter_for_join(
        shipments.select("tracking_number", "shipment_id"), df, "tracking_number"
    )
    shipment_ids = candidates.groupBy("tracking_number").agg(
        F.min("shipment_id").alias("shipment_id")
    )
    return join_lookup(df, shipment_ids, "tracking_number", "left")


def _deduplicate_by_tracking_number(
    shipments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Keep the shipment with the lowest id per tracking number, with ``matches`` counting all that share the number."""
    first_match = F.min(
        F.struct("shipment_id", "status", "shipped_at", "delivered_at", "carrier_key")
    )
    return (
        shipments.groupBy("tracking_number")
        .agg(F.count("*").alias("matches"), first_match.alias("first"))
        .select("tracking_number", "matches", "first.*")
        .transform(warehouse.join, "carrier_key", "carrier_code", how="left")
        .select("matches", *_RESULT_COLUMNS)
    )


def _read_tracking_requests(warehouse: Warehouse) -> DataFrame:
    tracking_number = normalize_tracking_number("typed_number").alias("tracking_number")
    return materialize_if_large(
        warehouse.read(TRACKING_REQUESTS)
        .select("request_id", "requested_at", tracking_number)
        .distinct()
    )


def track_parcel(spark: SparkSession, source: str, *, typed_number: str) -> DataFrame:
    """Look up a parcel by a user-entered tracking number.

    In a stored fact table, Bloom filters skip the row groups that do not contain the number.
    """
    warehouse = Warehouse(spark, source)
    matches = warehouse.read(SHIPMENTS).filter(
        F.col("tracking_number") == normalize_tracking_number(F.lit(typed_number))
    )
    return _deduplicate_by_tracking_number(matches, warehouse)


def track_parcels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Resolve every logged tracking request against a lookup table deduplicated and sorted by tracking number."""
    warehouse = Warehouse.for_job(spark, source, target)
    parcels = warehouse.build(
        PARCELS_BY_NUMBER,
        warehouse.stamp(SHIPMENTS, CARRIERS),
        lambda: _deduplicate_by_tracking_number(warehouse.read(SHIPMENTS), warehouse),
    )
    requests = _read_tracking_requests(warehouse)
    candidates = prefilter_for_join(parcels.read(), requests, "tracking_number")
    lookup = candidates.select(
        "tracking_number", "matches", F.struct(*_RESULT_COLUMNS).alias("answer")
    )
    joined = join_lookup(requests, lookup, "tracking_number", "left")
    return joined.select(
        "request_id", coalesce_zero("matches").alias("matches"), "answer.*"
    )


def parcel_position_at_request(spark: SparkSession, source: str) -> DataFrame:
    """Return the parcel's latest scan and scan count as of each tracking request."""
    warehouse = Warehouse(spark, source)
    requests = materialize_if_large(
        with_shipment_id(
            _read_tracking_requests(warehouse), warehouse.read(SHIPMENTS)
        ).drop("tracking_number")
    )
    joined = as_of_join(
        requests,
        prefilter_for_join(warehouse.read(SCANS), requests, "shipment_id"),
        "shipment_id",
        probe_order=["requested_at", "request_id"],
        event_order=["scanned_at", "scan_sequence", "scan_id"],
    )
    last_scan_columns = ("event.scan_type", "event.facility_key", "event.scanned_at")
    return joined.select(
        "request_id",
        "shipment_id",
        F.col("events_so_far").alias("scans_so_far"),
        *last_scan_columns,
    )


def tracking_demand(spark: SparkSession, source: str) -> DataFrame:
    """Compute tracking requests per parcel by carrier and outcome, to measure the support cost of late deliveries.

    Each request is attributed to the lowest shipment id matching its tracking number.
    """
    warehouse = Warehouse(spark, source)
    shipments = warehouse.read(SHIPMENTS)
    requests_per_number = (
        _read_tracking_requests(warehouse)
        .groupBy("tracking_number")
        .agg(F.count("*").alias("requests"))
    )
    requests_per_shipment = materialize_if_large(
        with_shipment_id(requests_per_number, shipments)
        .select("shipment_id", "requests")
        .dropna()
    )
    outcome = (
        F.when(F.col("status").isin("lost", "returned"), "failed")
        .when(F.col("delivered_at").isNull(), "undelivered")
        .when(is_sla_breached(), "late")
        .otherwise("on_time")
    )
    parcel_count = F.count("*")
    request_count = coalesce_zero(F.sum("requests"))
    return (
        warehouse.join(shipments, "service_key", "sla_hours")
        .select("shipment_id", "carrier_key", outcome.alias("outcome"))
        .transform(
            join_lookup, requests_per_shipment, "shipment_id", "left", NO_HOT_KEYS
        )
        .transform(warehouse.join, "carrier_key", "carrier_code")
        .groupBy("carrier_code", "outcome")
        .agg(
            parcel_count.alias("parcels"),
            F.count("requests").alias("parcels_asked_about"),
            request_count.alias("requests"),
            (request_count / parcel_count).alias("requests_per_parcel"),
        )
    )
