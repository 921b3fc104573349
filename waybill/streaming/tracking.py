"""Streaming jobs that maintain live tables of parcel positions, scan gaps and SLA alerts.

A scan can refer to a parcel of any age, so state grows with the total number of parcels seen. It is therefore kept in
tables sorted by shipment id rather than in the streaming state store, and each micro-batch reads only its id range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.exact import floor_div
from waybill.functions.parcels import due_at
from waybill.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    timestamp_literal,
    micros_between,
)
from waybill.journeys.steps import SCAN_ORDER
from waybill.operators.joins import join_lookup, join_sparse, prefilter_for_join
from waybill.operators.sizing import materialize_if_large
from waybill.session import materialize
from waybill.sources.tables import SCANS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse
from waybill.streaming.live import LiveTable
from waybill.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    read_parquet_stream,
    run_stream,
)

PARCEL_POSITIONS = Table(
    "parcel_positions",
    (
        "shipment_id bigint",
        "scan_sequence smallint",
        "scan_id bigint",
        "scan_type string",
        "facility_key bigint",
        "scanned_at timestamp",
        "scans bigint",
        "exceptions bigint",
        "ever_delivered boolean",
    ),
    month_of="scanned_at",
    sort_by=("shipment_id",),
)
SCAN_SESSIONS = Table(
    "scan_spells",
    (
        "shipment_id bigint",
        "spell bigint",
        "first_at timestamp",
        "last_scan struct<scanned_at:timestamp,scan_id:bigint,facility_key:bigint>",
        "delivered boolean",
    ),
    month_of="first_at",
    sort_by=("shipment_id",),
)
PARCEL_SCAN_GAPS = Table(
    "parcel_silences",
    (
        "shipment_id bigint",
        "silent_since timestamp",
        "resumed_at timestamp",
        "facility_key bigint",
    ),
    month_of="silent_since",
    sort_by=("shipment_id",),
)
PARCEL_DEADLINES = Table(
    "parcel_promises",
    (
        "shipment_id bigint",
        "carrier_key bigint",
        "shipped_at timestamp",
        "due_at timestamp",
    ),
    month_of="shipped_at",
    sort_by=("shipment_id",),
)
PENDING_SCANS = Table(
    "waiting_scans", SCANS.fields, month_of="scanned_at", sort_by=("shipment_id",)
)
SLA_ALERTS = Table(
    "sla_alerts",
    (
        "scan_id bigint",
        "shipment_id bigint",
        "carrier_key bigint",
        "due_at timestamp",
        "scanned_at timestamp",
        "scan_type string",
        "facility_key bigint",
    ),
    month_of="scanned_at",
)


def _merge_positions(positions: DataFrame) -> DataFrame:
    aggregated = positions.groupBy("shipment_id").agg(
        F.max(F.struct(*SCAN_ORDER, "scan_type", "facility_key", "scanned_at")).alias(
            "furthest"
        ),
        F.sum("scans").alias("scans"),
        F.sum("exceptions").alias("exceptions"),
        F.bool_or("ever_delivered").alias("ever_delivered"),
    )
    return aggregated.select(
        "shipment_id", "furthest.*", "scans", "exceptions", "ever_delivered"
    )


LIVE_POSITIONS = LiveTable(PARCEL_POSITIONS, "shipment_id", _merge_positions)


def _update_positions(batch: MicroBatch) -> None:
    metric_columns = {
        "scans": F.lit(1),
        "exceptions": (F.col("scan_type") == "exception").cast("int"),
        "ever_delivered": F.col("scan_type") == "delivered",
    }
    LIVE_POSITIONS.update(batch, batch.rows.withColumns(metric_columns))


def stream_parcel_position(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the live tracking table with each parcel's highest-sequence scan, regardless of arrival order."""
    scans = read_parquet_stream(spark, source, SCANS, files_per_batch)
    warehouse = Warehouse.for_job(spark, source, target)
    run_stream(scans, warehouse, PARCEL_POSITIONS, _update_positions, interval)
    return LIVE_POSITIONS.read(warehouse).drop("scan_id")


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("shipment_id", "spell").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_scan").alias("last_scan"),
        F.bool_or("delivered").alias("delivered"),
    )


def _find_scan_gaps(
    sessions: DataFrame, horizon: str, gap_threshold_micros: int
) -> DataFrame:
    shipment_window = Window.partitionBy("shipment_id").orderBy("spell")
    gaps = sessions.select(
        "shipment_id",
        F.col("last_scan.scanned_at").alias("silent_since"),
        F.lead("first_at").over(shipment_window).alias("resumed_at"),
        "last_scan.facility_key",
        F.bool_or("delivered").over(shipment_window).alias("delivered"),
    )
    gap_micros = micros_between(
        "silent_since", F.coalesce("resumed_at", timestamp_literal(horizon))
    )
    return gaps.filter(~F.col("delivered") & (gap_micros > gap_threshold_micros)).drop(
        "delivered"
    )


def stream_parcel_silences(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    horizon: str = "2026-01-01",
    quiet_hours: int = 48,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track every gap before ``horizon`` in which an undelivered parcel had no scan for more than ``quiet_hours``.

    Scans are grouped into sessions by tumbling windows of that length. A qualifying gap cannot fit inside one window,
    so only a parcel's first and last scan per session are needed. A late-arriving scan can shorten or retract a gap.
    ``horizon`` and ``quiet_hours`` must not change between runs against the same target.
    """
    gap_threshold_micros = quiet_hours * MICROS_PER_HOUR

    def update_scan_gaps(batch: MicroBatch) -> None:
        scans = batch.rows.filter(F.col("scanned_at") < timestamp_literal(horizon))
        sessions = scans.select(
            "shipment_id",
            floor_div(F.unix_micros("scanned_at"), gap_threshold_micros).alias("spell"),
            F.col("scanned_at").alias("first_at"),
            F.struct("scanned_at", "scan_id", "facility_key").alias("last_scan"),
            (F.col("scan_type") == "delivered").alias("delivered"),
        )
        batch.merge(SCAN_SESSIONS, adding=_merge_sessions(sessions))
        shipment_ids = materialize_if_large(scans.select("shipment_id").distinct())
        history = _merge_sessions(batch.lookup(SCAN_SESSIONS, shipment_ids))
        batch.merge(
            PARCEL_SCAN_GAPS,
            removing=shipment_ids,
            adding=_find_scan_gaps(history, horizon, gap_threshold_micros),
        )

    scans = read_parquet_stream(spark, source, SCANS, files_per_batch)
    warehouse = Warehouse.for_job(spark, source, target)
    return run_stream(scans, warehouse, PARCEL_SCAN_GAPS, update_scan_gaps, interval)


def _find_overdue_or_unmatched_scans(
    scans: DataFrame, deadlines: DataFrame
) -> DataFrame:
    """Return all scans of parcels scanned past their deadline or with no deadline row yet, with deadline columns."""
    last_scan_times = materialize_if_large(
        scans.groupBy("shipment_id").agg(F.max("scanned_at").alias("last_scanned_at"))
    )
    flagged_parcels = (
        last_scan_times.join(
            prefilter_for_join(deadlines, last_scan_times, "shipment_id"),
            "shipment_id",
            "left",
        )
        .filter(
            F.col("shipped_at").isNull() | (F.col("last_scanned_at") > F.col("due_at"))
        )
        .drop("last_scanned_at")
    )
    return join_sparse(scans, materialize(flagged_parcels), "shipment_id")


def stream_sla_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    watch_days: int = 30,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert for each scan made after the parcel's SLA deadline and within ``watch_days`` of shipping.

    Shipments and scans arrive as two streams. A stream-stream join without a watermark would retain every scan, so
    scans are instead buffered in a table until their shipment arrives. Each micro-batch reads only its id range.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    in_alert_window = (
        micros_between("shipped_at", "scanned_at") <= watch_days * MICROS_PER_DAY
    )
    should_alert = (F.col("scanned_at") > F.col("due_at")) & in_alert_window

    def emit_alerts(batch: MicroBatch) -> None:
        is_scan = F.col("scan_id").isNotNull()
        shipments = batch.rows.filter(~is_scan)
        deadlines = warehouse.join(
            shipments, "service_key", "sla_hours", how="left"
        ).withColumn("due_at", due_at())
        batch.merge(
            PARCEL_DEADLINES, adding=deadlines.select(*PARCEL_DEADLINES.columns)
        )

        new_shipment_ids = materialize_if_large(shipments.select("shipment_id"))
        pending_scans = prefilter_for_join(
            warehouse.stored(PENDING_SCANS).read(), new_shipment_ids, "shipment_id"
        )
        matched_pending_scans = join_lookup(
            pending_scans, new_shipment_ids, "shipment_id", "left_semi"
        )
        scans = (
            batch.rows.filter(is_scan)
            .select(*SCANS.columns)
            .unionByName(matched_pending_scans)
        )
        is_unmatched = F.col("shipped_at").isNull()
        flagged_scans = materialize(
            _find_overdue_or_unmatched_scans(
                scans, warehouse.read(PARCEL_DEADLINES)
            ).filter(should_alert | is_unmatched)
        )
        # Write alerts first: if the batch is retried, the buffered scans it matched must still be pending.
        batch.merge(
            SLA_ALERTS,
            adding=flagged_scans.filter(should_alert).select(*SLA_ALERTS.columns),
        )
        batch.merge(
            PENDING_SCANS,
            removing=new_shipment_ids,
            adding=flagged_scans.filter(is_unmatched).select(*SCANS.columns),
        )

    shipment_stream, scan_stream = (
        read_parquet_stream(spark, source, table, files_per_batch)
        for table in (SHIPMENTS, SCANS)
    )
    shipment_events = shipment_stream.select(
        "shipment_id", "carrier_key", "service_key", "shipped_at"
    )
    events = shipment_events.unionByName(scan_stream, allowMissingColumns=True)
    return run_stream(events, warehouse, SLA_ALERTS, emit_alerts, interval)
