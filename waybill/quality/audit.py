"""Post-load audit: eight warehouse-wide data quality checks, and a quality gate that raises if any of them fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import coalesce_zero
from waybill.operators.sizing import NO_HOT_KEYS
from waybill.operators.stacking import union_all
from waybill.quality.checks import (
    expected_date_key,
    find_duplicate_tracking_numbers,
    sequence_stats,
    is_sequence_invalid,
    status_inconsistency,
)
from waybill.quality.rules import DataQualityError, shipment_rules
from waybill.rollup.throughput import THROUGHPUT, refresh
from waybill.sources.tables import SCANS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

QUALITY_REPORT = Table("quality_report")


def _count_violations(df: DataFrame, **violations: Column) -> DataFrame:
    """Compute the named violation counts in a single pass over ``df`` and return one row per check."""
    counts_df = df.agg(
        *(coalesce_zero(count).alias(name) for name, count in violations.items())
    )
    return counts_df.unpivot([], list(violations), "check_name", "violations")


def _check_rows_and_rollup(shipments_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count row-level shipment violations per facility and day, which also gives the rollup's expected row count."""
    row_level_checks = {
        "orphan_carriers": F.count_if(F.col("carrier_code").isNull()),
        "negative_transit": F.count_if(~shipment_rules()["delivered_after_shipped"]),
        "status_mismatch": F.count(status_inconsistency()),
        "date_key_mismatch": F.count_if(F.col("date_key") != expected_date_key()),
    }
    facility_days_df = (
        warehouse.join(shipments_df, "carrier_key", "carrier_code", how="left")
        .groupBy("origin_facility_key", "date_key")
        .agg(*(count.alias(name) for name, count in row_level_checks.items()))
        .transform(
            warehouse.join, "date_key", how="left", hot=NO_HOT_KEYS, sign=F.lit(1)
        )
    )
    rollup_df = warehouse.read(THROUGHPUT).select(F.lit(-1).alias("sign"))
    reconciliation_df = facility_days_df.unionByName(
        rollup_df, allowMissingColumns=True
    )
    return _count_violations(
        reconciliation_df,
        **{name: F.sum(name) for name in row_level_checks},
        rollup_staleness=F.abs(F.sum("sign")),
    )


def run_checks(warehouse: Warehouse) -> DataFrame:
    """Return ``check_name``, ``violations`` and ``passed`` for each check, using the tables and rollup as stored."""
    shipments_df = warehouse.read(SHIPMENTS)
    tracking_checks_df = _count_violations(
        find_duplicate_tracking_numbers(shipments_df), duplicate_tracking=F.count("*")
    )

    journeys_df = warehouse.read(SCANS).groupBy("shipment_id").agg(*sequence_stats())
    journey_checks_df = _count_violations(
        journeys_df.join(
            shipments_df.select("shipment_id", F.lit(True).alias("shipped")),
            "shipment_id",
            "left",
        ),
        orphan_scans=F.sum(F.when(F.col("shipped").isNull(), F.col("scans"))),
        sequence_gaps=F.count_if(is_sequence_invalid()),
    )
    checks_df = union_all(
        [
            _check_rows_and_rollup(shipments_df, warehouse),
            tracking_checks_df,
            journey_checks_df,
        ]
    )
    return checks_df.withColumn("passed", F.col("violations") == 0)


def write_quality_report(warehouse: Warehouse) -> DataFrame:
    """Run the checks, then write and return the quality report."""
    return warehouse.stored(QUALITY_REPORT).replace(run_checks(warehouse)).read()


def quality_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the rollup, then run and report all eight warehouse checks without raising on failed checks."""
    warehouse = Warehouse.for_job(spark, source, target)
    refresh(warehouse)
    return write_quality_report(warehouse)


def quality_gate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_stored: bool = False,
) -> DataFrame:
    """Run all eight checks and, if any fail, raise ``DataQualityError`` with their count and names.

    With ``as_stored``, the rollup is not refreshed first, so a missed refresh fails the gate.
    """
    if as_stored:
        report_df = write_quality_report(Warehouse.for_job(spark, source, target))
    else:
        report_df = quality_report(spark, source, target)
    failed_checks = [
        f"{row.check_name} ({row.violations})"
        for row in report_df.filter(~F.col("passed")).collect()
    ]
    if failed_checks:
        raise DataQualityError(
            f"{len(failed_checks)} of the quality checks failed: {', '.join(sorted(failed_checks))}."
        )
    return report_df
