"""Validate landed shipment records and upsert them into the shipment fact table by tracking number."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.logic import all_of
from waybill.loading.ledger import ChangeLedger
from waybill.operators.joins import join_lookup, join_sparse
from waybill.operators.numbering import assign_keys
from waybill.quality.checks import expected_date_key
from waybill.quality.rules import is_complete, reasons, shipment_rules
from waybill.rollup.incremental import (
    merge_shipments,
    refresh_if_exists,
    refresh_incrementally,
)
from waybill.rollup.throughput import GRAIN, OUTCOME_COLUMNS
from waybill.session import materialize, run_concurrently
from waybill.sources.months import (
    FIRST_MONTH,
    SHIPMENT_MONTH_COUNT,
    MonthRange,
    shipment_months,
)
from waybill.sources.tables import (
    DIMENSION_BY_FOREIGN_KEY,
    LANDED_SHIPMENTS,
    SCANS,
    SHIPMENTS,
    Table,
)
from waybill.sources.warehouse import Warehouse

LOADABLE_SHIPMENTS = Table("loadable_shipments")
APPLIED_RECORDS = ChangeLedger(LANDED_SHIPMENTS, "tracking_number")

# Each entry is (code column in the landed record, business key in the dimension, foreign key in the fact table).
_CODE_LOOKUPS = (
    ("customer_code", "customer_code", "customer_key"),
    ("carrier_code", "carrier_code", "carrier_key"),
    ("origin_code", "facility_code", "origin_facility_key"),
    ("dest_code", "facility_code", "dest_facility_key"),
    ("service_code", "service_code", "service_key"),
)
_DATA_COLUMNS = [name for name in SHIPMENTS.columns if name != SHIPMENTS.row_id]


def validate_records(
    records: DataFrame, warehouse: Warehouse, months: MonthRange
) -> DataFrame:
    """Resolve landed codes to surrogate keys, derive ``date_key``, and list any violated rules in ``reasons``."""
    for code, business_key, foreign_key in _CODE_LOOKUPS:
        dimension = DIMENSION_BY_FOREIGN_KEY[foreign_key]
        lookup = warehouse.read(dimension).select(
            F.col(business_key).alias(code), F.col(dimension.row_id).alias(foreign_key)
        )
        records = join_lookup(records, lookup, code, "left")
    fact_rules = shipment_rules()
    measure_rule_names = (
        "weight_positive",
        "zones_positive",
        "value_not_negative",
        "cost_not_negative",
    )
    rules = {
        "missing_value": is_complete(LANDED_SHIPMENTS),
        "unknown_code": all_of(
            F.col(code).isNull() | F.col(foreign_key).isNotNull()
            for code, _, foreign_key in _CODE_LOOKUPS
        ),
        "no_month": months.accepts_row(),
        "bad_measure": all_of(fact_rules[name] for name in measure_rule_names),
        "bad_status": fact_rules["status_known"],
        "negative_transit": fact_rules["delivered_after_shipped"],
    }
    return records.withColumns(
        {"date_key": expected_date_key(), "reasons": reasons(rules)}
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the distinct invalid records with their raw values and rejection ``reasons``."""
    return (
        validated.filter(F.col("reasons") != "")
        .select(*LANDED_SHIPMENTS.columns, "reasons")
        .distinct()
    )


def _match_existing_shipments(
    latest_records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Match records to existing shipments on tracking number.

    Returns each match's stored ID and date key, the incoming values as ``new``, and a ``differs`` change flag.
    """
    row_struct = F.struct(*_DATA_COLUMNS)
    existing = warehouse.read_near(SHIPMENTS, latest_records.select("tracking_number"))
    matched = join_sparse(
        existing,
        latest_records.select("tracking_number", row_struct.alias("new")),
        "tracking_number",
    )
    return matched.select(
        "shipment_id", "date_key", "new", (row_struct != F.col("new")).alias("differs")
    )


@dataclass(frozen=True)
class ShipmentLoadResult:
    """The result of a merge: the applied records, the rejected records, and the previous maximum shipment ID."""

    winners: DataFrame
    refused: DataFrame
    previous_highest_id: int


def apply_landed_shipments(
    warehouse: Warehouse, records: DataFrame, months: MonthRange
) -> ShipmentLoadResult:
    """Upsert the latest valid version of each landed shipment and quarantine invalid records.

    A version identical to the stored row does not trigger a partition rewrite. Versions that a previous load has
    already applied or superseded are ignored.
    """
    validated, max_id = run_concurrently(
        warehouse.spark,
        lambda: materialize(validate_records(records, warehouse, months)),
        # Include scans so that a new shipment never reuses an ID referenced by orphan scans.
        lambda: warehouse.highest_id("shipment_id", SHIPMENTS, SCANS),
    )
    valid = validated.filter(F.col("reasons") == "").select(
        "changed_at", "record_id", *_DATA_COLUMNS
    )
    rejected = get_rejected_records(validated)
    latest_records, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(APPLIED_RECORDS.winners(valid, warehouse)),
        lambda: warehouse.append_missing(
            LANDED_SHIPMENTS.quarantine, rejected, "record_id"
        ),
    )

    matches = materialize(_match_existing_shipments(latest_records, warehouse))
    updates = matches.filter("differs")
    unmatched = latest_records.join(
        matches.select("new.tracking_number").distinct(), "tracking_number", "left_anti"
    )
    inserts = assign_keys(
        unmatched.select(*_DATA_COLUMNS), "shipment_id", ["tracking_number"], max_id
    )
    merge_shipments(
        warehouse, updates, updates.select("shipment_id", "new.*").unionByName(inserts)
    )
    APPLIED_RECORDS.record(latest_records, warehouse)
    return ShipmentLoadResult(latest_records, rejected, max_id)


def validate_landed_shipments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
) -> DataFrame:
    """Validate landed shipments against all fact table rules, staging valid records and quarantining the rest."""
    warehouse = Warehouse.for_job(spark, source, target)
    records = (
        warehouse.read(LANDED_SHIPMENTS)
        .groupBy(*LANDED_SHIPMENTS.columns)
        .agg(F.count("*").alias("copies"))
    )
    validated = materialize(
        validate_records(records, warehouse, shipment_months(first_month, month_count))
    )
    is_valid = F.col("reasons") == ""
    loadable = validated.filter(is_valid).select(
        "record_id", "landed_at", "changed_at", *_DATA_COLUMNS, "remark"
    )
    run_concurrently(
        spark,
        lambda: warehouse.stored(LOADABLE_SHIPMENTS).replace(loadable),
        lambda: warehouse.append_missing(
            LANDED_SHIPMENTS.quarantine, get_rejected_records(validated), "record_id"
        ),
    )
    return validated.select(
        "record_id", "tracking_number", "copies", "reasons", is_valid.alias("valid")
    )


def upsert_shipments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
) -> DataFrame:
    """Upsert landed records into the month-partitioned shipment fact by tracking number, so reruns never double-count.

    Refreshes the rollup if it exists. Returns the updated fact table. ``action`` indicates whether this run inserted,
    updated or kept each row.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    months = shipment_months(first_month, month_count)
    load_result = apply_landed_shipments(
        warehouse, warehouse.read(LANDED_SHIPMENTS), months
    )
    refresh_if_exists(warehouse)
    applied_keys = load_result.winners.select(
        "tracking_number", F.lit(True).alias("landed")
    )
    is_new = F.col("shipment_id") > load_result.previous_highest_id
    action = (
        F.when(is_new, "inserted").when(F.col("landed"), "updated").otherwise("kept")
    )
    merged = join_sparse(
        warehouse.read(SHIPMENTS), applied_keys, "tracking_number", "left"
    )
    return merged.select(*SHIPMENTS.columns, action.alias("action"))


def retry_quarantined_shipments(
    spark: SparkSession,
    target: str,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
) -> DataFrame:
    """Load and release quarantined records whose customer, facility or monthly partition has since been added.

    A released record never overwrites a newer version of its shipment. Returns the records released from quarantine.
    """
    warehouse = Warehouse(spark, target)
    quarantined = warehouse.read(LANDED_SHIPMENTS.quarantine)
    load_result = apply_landed_shipments(
        warehouse,
        quarantined.drop("reasons"),
        shipment_months(first_month, month_count),
    )
    refresh_if_exists(warehouse)
    released = quarantined.join(load_result.refused, "record_id", "left_anti")
    warehouse.merge(LANDED_SHIPMENTS.quarantine, removing=released.select("record_id"))
    return released.select(
        "record_id", "tracking_number", F.col("reasons").alias("former_reasons")
    )


def refresh_throughput_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
) -> DataFrame:
    """Upsert landed shipments, then refresh the rollup incrementally by recomputing only the days that changed.

    Returns the full rollup. ``day_touched`` is also true for days whose records were identical to the stored rows.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    refresh_incrementally(warehouse)
    previous_shipments = warehouse.read(SHIPMENTS).select(
        "shipment_id", "tracking_number", "date_key"
    )
    months = shipment_months(first_month, month_count)
    applied = apply_landed_shipments(
        warehouse, warehouse.read(LANDED_SHIPMENTS), months
    ).winners
    rollup = refresh_incrementally(warehouse).read()

    overwritten = join_sparse(
        previous_shipments,
        applied.select("tracking_number"),
        "tracking_number",
        "left_semi",
    )
    affected_date_keys = (
        applied.select("date_key").union(overwritten.select("date_key")).distinct()
    )
    affected_dates = warehouse.join(affected_date_keys, "date_key", "full_date")
    joined = rollup.join(affected_dates, "full_date", "left")
    return joined.select(
        *GRAIN, *OUTCOME_COLUMNS, F.col("date_key").isNotNull().alias("day_touched")
    )
