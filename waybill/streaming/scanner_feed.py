"""Streaming jobs that ingest and aggregate raw scanner messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import floor_div
from waybill.functions.times import MICROS_PER_HOUR, micros_between
from waybill.loading.scans import get_malformed_messages, parse_and_stage_messages
from waybill.operators.picking import get_latest_records
from waybill.session import materialize, run_concurrently
from waybill.sources.scan_messages import parse_messages
from waybill.sources.tables import LANDED_SCANS, Table
from waybill.sources.warehouse import Warehouse
from waybill.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    read_parquet_stream,
    run_stream,
)

INGESTED_SCANS = Table(
    "ingested_scans",
    (
        "tracking_number string",
        "scan_sequence smallint",
        "scanned_at timestamp",
        "facility_code string",
        "scan_type string",
    ),
    month_of="scanned_at",
    sort_by=("scanned_at",),
)
HOURLY_SCAN_LOAD = Table(
    "hourly_scan_load",
    (
        "facility_code string",
        "hour_start timestamp",
        "scans bigint",
        "exceptions bigint",
        "late_messages bigint",
    ),
    month_of="hour_start",
    sort_by=("hour_start", "facility_code"),
)
COUNTED_MESSAGES = Table(
    "counted_messages",
    ("message_id bigint", "received_at timestamp"),
    month_of="received_at",
    sort_by=("message_id",),
)


def _ingest_batch(batch: MicroBatch) -> None:
    parsed_df = parse_and_stage_messages(batch.rows)
    scans_df = (
        parsed_df.filter("well_formed").select(*INGESTED_SCANS.columns).distinct()
    )
    # The table is sorted by scanned_at, so listing it first limits the duplicate lookup to the batch's time range.
    dedup_keys = (
        "scanned_at",
        "tracking_number",
        "scan_sequence",
        "facility_code",
        "scan_type",
    )
    run_concurrently(
        batch.warehouse.spark,
        lambda: batch.append_missing(INGESTED_SCANS, scans_df, *dedup_keys),
        lambda: batch.append_missing(
            INGESTED_SCANS.quarantine, get_malformed_messages(parsed_df), "message_id"
        ),
    )


def stream_ingest_scans(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming scanner messages into a month-partitioned table, deduplicating across retries and restarts.

    Retries can arrive arbitrarily late, so scans are deduplicated against the table itself and the query is stateless.
    """
    messages_df = read_parquet_stream(spark, source, LANDED_SCANS, files_per_batch)
    return run_stream(
        messages_df,
        Warehouse.for_job(spark, source, target),
        INGESTED_SCANS,
        _ingest_batch,
        interval,
    )


def _count_messages(batch: MicroBatch, late_hours: int) -> None:
    if batch.is_in(COUNTED_MESSAGES):
        return
    valid_df = parse_messages(batch.rows).filter("well_formed")
    projected_df = valid_df.select(
        "message_id", "received_at", "scanned_at", "facility_code", "scan_type"
    )
    messages_df = materialize(
        get_latest_records(projected_df, ["message_id"], ["received_at"])
    )
    new_messages_df = messages_df.join(
        batch.lookup(COUNTED_MESSAGES, messages_df.select("message_id")),
        "message_id",
        "left_anti",
    )

    is_late = micros_between("scanned_at", "received_at") > late_hours * MICROS_PER_HOUR
    metrics = {
        "scans": ~is_late,
        "exceptions": ~is_late & (F.col("scan_type") == "exception"),
        "late_messages": is_late,
    }
    hour_start = F.timestamp_micros(
        floor_div(F.unix_micros("scanned_at"), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
    by_hour = new_messages_df.groupBy("facility_code", hour_start.alias("hour_start"))
    batch_counts_df = materialize(
        by_hour.agg(
            *(F.count_if(condition).alias(name) for name, condition in metrics.items())
        )
    )
    hours_df = batch_counts_df.select("hour_start").distinct()
    combined_by_hour = batch_counts_df.unionByName(
        batch.lookup(HOURLY_SCAN_LOAD, hours_df)
    ).groupBy("facility_code", "hour_start")
    # Commit the counts before the message IDs, so that a replayed batch does not skip uncounted messages.
    batch.merge(
        HOURLY_SCAN_LOAD,
        removing=hours_df,
        adding=combined_by_hour.agg(*(F.sum(name).alias(name) for name in metrics)),
    )
    batch.merge(
        COUNTED_MESSAGES, adding=new_messages_df.select(*COUNTED_MESSAGES.columns)
    )


def stream_hourly_scan_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    late_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Count scans, exceptions and late messages (delayed by more than ``late_hours``) per facility and scan hour.

    Each message is counted once, however late it or a duplicate arrives. Messages are deduplicated against a table
    sorted by message ID, so the query is stateless.
    """
    messages_df = read_parquet_stream(spark, source, LANDED_SCANS, files_per_batch)
    process_batch = partial(_count_messages, late_hours=late_hours)
    return run_stream(
        messages_df,
        Warehouse.for_job(spark, source, target),
        HOURLY_SCAN_LOAD,
        process_batch,
        interval,
    )
