"""Parse scanner messages and append them to the scan fact table without creating duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.logic import all_of
from waybill.lookups.tracking import with_shipment_id
from waybill.operators.joins import join_lookup, prefilter_for_join
from waybill.operators.numbering import assign_keys
from waybill.quality.rules import scan_rules
from waybill.session import materialize, run_concurrently
from waybill.sources.months import (
    FIRST_MONTH,
    SHIPMENT_MONTH_COUNT,
    MonthRange,
    scan_months,
)
from waybill.sources.scan_messages import parse_messages
from waybill.sources.tables import FACILITIES, LANDED_SCANS, SCANS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

STAGED_SCANS = Table("staged_scans")

# Outcomes that cause a message to be quarantined.
REJECTION_REASONS = ("malformed", "invalid", "unknown_parcel")
# Business key: a shipment has one scan per sequence number.
_SCAN_KEY = ["shipment_id", "scan_sequence"]
_DATA_COLUMNS = [name for name in SCANS.columns if name != SCANS.row_id]


def parse_and_stage_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate and parse messages, materializing the result so that downstream steps do not reparse them."""
    return materialize(parse_messages(messages.distinct()))


def get_malformed_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages that failed to parse as quarantine rows, including their raw payload."""
    return parsed.filter(~F.col("well_formed")).select(
        *LANDED_SCANS.columns, F.lit("malformed").alias("reasons")
    )


def _resolve_foreign_keys(
    parsed: DataFrame, warehouse: Warehouse, months: MonthRange
) -> DataFrame:
    """Look up ``facility_key`` and ``shipment_id``, and set ``refusal`` to the rejection reason, or null if valid."""
    facilities = warehouse.read(FACILITIES).select("facility_code", "facility_key")
    resolved = join_lookup(
        with_shipment_id(parsed, warehouse.read(SHIPMENTS)),
        facilities,
        "facility_code",
        "left",
    )
    is_valid = all_of(
        [
            F.col("facility_key").isNotNull(),
            months.accepts_row(),
            *scan_rules().values(),
        ]
    )
    rejection_reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(~is_valid, "invalid")
        .when(F.col("shipment_id").isNull(), "unknown_parcel")
    )
    return resolved.select(
        *LANDED_SCANS.columns, *_DATA_COLUMNS, rejection_reason.alias("refusal")
    )


def _classify_messages(resolved: DataFrame, existing_scans: DataFrame) -> DataFrame:
    """Assign each message an ``outcome``. The earliest valid message for each new scan key is marked 'appended'."""
    accepted = resolved.filter(F.col("refusal").isNull())
    first_messages = accepted.groupBy(*_SCAN_KEY).agg(
        F.min_by("message_id", F.struct("received_at", "message_id")).alias("first")
    )
    existing_keys = prefilter_for_join(
        existing_scans.select(*_SCAN_KEY), accepted, "shipment_id"
    )
    new_keys = first_messages.join(existing_keys, _SCAN_KEY, "left_anti")
    outcome = (
        F.when(F.col("first").isNull(), "already_stored")
        .when(F.col("first") != F.col("message_id"), "repeat")
        .otherwise("appended")
    )
    joined = join_lookup(resolved.drop("payload"), new_keys, _SCAN_KEY, "left")
    return joined.select(
        "message_id", F.coalesce("refusal", outcome).alias("outcome"), *_DATA_COLUMNS
    )


def apply_landed_scans(
    warehouse: Warehouse, parsed: DataFrame, months: MonthRange
) -> DataFrame:
    """Append new scans from the parsed messages and quarantine rejected messages. Returns each message's outcome."""
    existing_scans = warehouse.read(SCANS)
    resolved, max_id = run_concurrently(
        warehouse.spark,
        lambda: materialize(_resolve_foreign_keys(parsed, warehouse, months)),
        lambda: warehouse.highest_id("scan_id", SCANS),
    )
    rejected = resolved.select(
        *LANDED_SCANS.columns, F.col("refusal").alias("reasons")
    ).dropna(subset="reasons")
    outcomes, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(_classify_messages(resolved, existing_scans)),
        lambda: warehouse.append_missing(
            LANDED_SCANS.quarantine, rejected, "message_id"
        ),
    )
    new_scans = assign_keys(
        outcomes.filter(F.col("outcome") == "appended"),
        "scan_id",
        ["message_id"],
        max_id,
    )
    warehouse.merge(SCANS, adding=new_scans.select(*SCANS.columns))
    return outcomes


def parse_scan_messages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse raw scanner messages into a typed staging table and quarantine malformed ones."""
    warehouse = Warehouse.for_job(spark, source, target)
    parsed = parse_and_stage_messages(warehouse.read(LANDED_SCANS))
    run_concurrently(
        spark,
        lambda: warehouse.stored(STAGED_SCANS).replace(
            parsed.filter("well_formed").drop("payload", "well_formed")
        ),
        lambda: warehouse.append_missing(
            LANDED_SCANS.quarantine, get_malformed_messages(parsed), "message_id"
        ),
    )
    return parsed.drop("payload")


def append_landed_scans(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
) -> DataFrame:
    """Append scanner messages to the scan fact table, resolving shipment and facility keys and skipping duplicates.

    Returns each message's outcome, with the scan columns populated only for appended messages.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    parsed = parse_and_stage_messages(warehouse.read(LANDED_SCANS))
    outcomes = apply_landed_scans(
        warehouse, parsed, scan_months(first_month, month_count)
    )
    is_appended = F.col("outcome") == "appended"
    return outcomes.select(
        "message_id",
        "outcome",
        *(F.when(is_appended, F.col(name)).alias(name) for name in _DATA_COLUMNS),
    )


def retry_quarantined_scans(
    spark: SparkSession,
    target: str,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
) -> DataFrame:
    """Append quarantined scans whose shipment has since been loaded, and remove their messages from quarantine.

    Returns the new outcome of every message that was quarantined as 'unknown_parcel'.
    """
    warehouse = Warehouse(spark, target)
    quarantined = (
        warehouse.read(LANDED_SCANS.quarantine)
        .filter(F.col("reasons") == "unknown_parcel")
        .drop("reasons")
    )
    outcomes = apply_landed_scans(
        warehouse,
        parse_and_stage_messages(quarantined),
        scan_months(first_month, month_count),
    )
    released = outcomes.filter(~F.col("outcome").isin(*REJECTION_REASONS))
    warehouse.merge(LANDED_SCANS.quarantine, removing=released.select("message_id"))
    return outcomes.select("message_id", "outcome")
