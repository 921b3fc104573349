"""Streaming jobs that maintain live tables from shipments and landed shipment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.loading.shipments import validate_records, get_rejected_records
from waybill.operators.picking import get_latest_records
from waybill.rollup.throughput import (
    GRAIN,
    OUTCOME_COLUMNS,
    THROUGHPUT,
    aggregate_daily_totals,
    enrich_totals,
)
from waybill.session import materialize, run_concurrently
from waybill.sources.months import FIRST_MONTH, SHIPMENT_MONTH_COUNT, shipment_months
from waybill.sources.tables import LANDED_SHIPMENTS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse
from waybill.streaming.live import LiveTable
from waybill.streaming.runner import (
    FILES_PER_BATCH,
    MicroBatch,
    read_parquet_stream,
    run_stream,
)

CURRENT_SHIPMENTS = Table(
    "current_shipments",
    (
        "tracking_number string",
        "record_id bigint",
        "changed_at timestamp",
        "shipped_at timestamp",
        "delivered_at timestamp",
        "status string",
        "shipping_cost decimal(10,2)",
        "carrier_key bigint",
        "origin_facility_key bigint",
        "customer_key bigint",
    ),
    month_of="shipped_at",
    sort_by=("tracking_number",),
)


def stream_facility_throughput(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the daily facility rollup as shipments arrive, replacing the nightly refresh.

    State is one row per facility and day, so no watermark is needed and arbitrarily late shipments are still counted.
    """
    warehouse = Warehouse.for_job(spark, source, target)

    def upsert_daily_totals(batch: MicroBatch) -> None:
        updated_totals = enrich_totals(materialize(batch.rows), warehouse)
        batch.merge(
            THROUGHPUT,
            removing=updated_totals.select("full_date", "facility_key"),
            adding=updated_totals,
        )

    totals = aggregate_daily_totals(
        read_parquet_stream(spark, source, SHIPMENTS, files_per_batch)
    )
    rollup = run_stream(
        totals,
        warehouse,
        THROUGHPUT,
        upsert_daily_totals,
        interval,
        output_mode="update",
    )
    return rollup.select(*GRAIN, *OUTCOME_COLUMNS, "capacity_utilisation")


def _get_latest_shipments(records: DataFrame) -> DataFrame:
    return get_latest_records(records, ["tracking_number"], ["changed_at", "record_id"])


LIVE_SHIPMENTS = LiveTable(CURRENT_SHIPMENTS, "tracking_number", _get_latest_shipments)


def stream_upsert_shipments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest valid record for each parcel as shipment records arrive, ignoring stale versions."""
    warehouse = Warehouse.for_job(spark, source, target)
    months = shipment_months(first_month, month_count)

    def upsert(batch: MicroBatch) -> None:
        validation_results = materialize(
            validate_records(batch.rows, warehouse, months)
        )
        valid_records = validation_results.filter(F.col("reasons") == "").select(
            *CURRENT_SHIPMENTS.columns
        )
        run_concurrently(
            spark,
            lambda: LIVE_SHIPMENTS.update(batch, valid_records),
            lambda: batch.append_missing(
                CURRENT_SHIPMENTS.quarantine,
                get_rejected_records(validation_results),
                "record_id",
            ),
        )

    records = read_parquet_stream(spark, source, LANDED_SHIPMENTS, files_per_batch)
    run_stream(records, warehouse, CURRENT_SHIPMENTS, upsert, interval)
    return LIVE_SHIPMENTS.read(warehouse)
