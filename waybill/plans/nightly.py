"""The nightly incremental load.

Each step compares its feed with the stored data and writes only the changes, in a single commit per table. The load is
therefore idempotent and needs no resume logic: rerun it after an interruption, and completed steps become no-ops.
Once all feeds are applied, their files are marked as processed and later runs skip them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum
from waybill.functions.times import Period
from waybill.loading.customers import apply_landed_customers, get_rejected_changes
from waybill.loading.deliveries import PendingFiles
from waybill.loading.scans import (
    REJECTION_REASONS,
    apply_landed_scans,
    parse_and_stage_messages,
)
from waybill.loading.shipments import ShipmentLoadResult, apply_landed_shipments
from waybill.operators.stacking import union_all
from waybill.quality.audit import write_quality_report
from waybill.rollup.incremental import refresh_incrementally
from waybill.rollup.throughput import THROUGHPUT, read_throughput
from waybill.session import run_concurrently
from waybill.sources.months import (
    FIRST_MONTH,
    SHIPMENT_MONTH_COUNT,
    scan_months,
    shipment_months,
)
from waybill.sources.tables import (
    CARRIERS,
    CUSTOMERS,
    DATES,
    FACILITIES,
    LANDED_CUSTOMERS,
    LANDED_SCANS,
    LANDED_SHIPMENTS,
    SCANS,
    SERVICES,
    SHIPMENTS,
    Table,
)
from waybill.sources.warehouse import Warehouse

_REVENUE_COLUMN = {SHIPMENTS: "shipping_cost", THROUGHPUT: "revenue"}


def _summarise_table_change(
    table: Table,
    before_df: DataFrame,
    after_df: DataFrame,
    rejected_df: DataFrame | None,
) -> DataFrame:
    null_amount = F.lit(None).cast("decimal(10,2)")
    amount = F.col(_REVENUE_COLUMN[table]) if table in _REVENUE_COLUMN else null_amount
    combined_df = after_df.select(F.lit("after").alias("part"), amount.alias("amount"))
    combined_df = combined_df.union(before_df.select(F.lit("before"), null_amount))
    if rejected_df is not None:
        combined_df = combined_df.union(
            rejected_df.select(F.lit("refused"), null_amount)
        )
    return combined_df.agg(
        F.lit(table.name).alias("table_name"),
        F.count_if(F.col("part") == "before").alias("rows_before"),
        F.count_if(F.col("part") == "after").alias("rows_after"),
        F.count_if(F.col("part") == "refused").alias("landed_rejected"),
        money_sum("amount").alias("revenue_after"),
    )


def nightly_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
    landed_since: str | None = None,
) -> DataFrame:
    """Apply the landed merchants, shipments and scans in ``source`` to the warehouse, refresh its rollup and audit it.

    Tables missing from the warehouse are initialized from ``source``. The quality report is saved, but failed checks
    do not fail the load. Only files not processed by an earlier run are read. Returns a change summary per table.

    ``landed_since`` permanently skips older shipment records, such as those already in the initial snapshot.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    before_dfs = {
        table: warehouse.read(table) for table in (CUSTOMERS, SHIPMENTS, SCANS)
    }
    before_dfs[THROUGHPUT] = read_throughput(warehouse)
    pending_files = PendingFiles(
        warehouse, LANDED_CUSTOMERS, LANDED_SHIPMENTS, LANDED_SCANS
    )
    customer_changes_df = pending_files.read(LANDED_CUSTOMERS)

    def apply_customers_and_shipments() -> ShipmentLoadResult:
        # Assign new customer keys above any used in shipments, so a new merchant never matches orphan shipments.
        apply_landed_customers(
            warehouse,
            customer_changes_df,
            above=warehouse.highest_id("customer_key", SHIPMENTS),
        )
        landed_df = pending_files.read(LANDED_SHIPMENTS).filter(
            Period(landed_since).contains(F.col("landed_at"))
        )
        return apply_landed_shipments(
            warehouse, landed_df, shipment_months(first_month, month_count)
        )

    shipment_result, parsed_scans, _ = run_concurrently(
        spark,
        apply_customers_and_shipments,
        lambda: parse_and_stage_messages(pending_files.read(LANDED_SCANS)),
        lambda: warehouse.adopt(DATES, CARRIERS, FACILITIES, SERVICES, SCANS),
    )
    scan_outcomes_df, _ = run_concurrently(
        spark,
        lambda: apply_landed_scans(
            warehouse, parsed_scans, scan_months(first_month, month_count)
        ),
        lambda: refresh_incrementally(warehouse),
    )
    pending_files.acknowledge()
    write_quality_report(warehouse)

    rejected_dfs = {
        CUSTOMERS: get_rejected_changes(customer_changes_df),
        SHIPMENTS: shipment_result.refused,
        SCANS: scan_outcomes_df.filter(F.col("outcome").isin(*REJECTION_REASONS)),
    }
    return union_all(
        _summarise_table_change(
            table, before_dfs[table], warehouse.read(table), rejected_dfs.get(table)
        )
        for table in before_dfs
    )
