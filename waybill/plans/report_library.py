"""Batch runner for the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.journeys.steps import journey_dwell
from waybill.operators.stacking import union_all
from waybill.reports.carriers import carrier_monthly_trend, published_carrier_sla
from waybill.reports.facilities import facility_utilisation, peak_season_effect
from waybill.reports.merchants import top_customers_by_region
from waybill.rollup.incremental import refresh_incrementally
from waybill.rollup.throughput import THROUGHPUT, is_outdated
from waybill.sources.tables import Table
from waybill.sources.warehouse import Warehouse

FACT_REPORTS = {
    "carrier_sla": published_carrier_sla,
    "carrier_monthly_trend": carrier_monthly_trend,
    "top_customers_by_region": top_customers_by_region,
    "journey_dwell": journey_dwell,
}
ROLLUP_REPORTS = {
    "facility_utilisation": facility_utilisation,
    "peak_season_effect": peak_season_effect,
}
REPORTS = {**FACT_REPORTS, **ROLLUP_REPORTS}


def _ensure_current_rollup(warehouse: Warehouse) -> str:
    """Return the source path if its rollup is up to date; otherwise refresh the target's rollup and return its path."""
    if warehouse.source.has(THROUGHPUT) and not is_outdated(warehouse.source):
        return warehouse.source.folder.path
    refresh_incrementally(warehouse)
    return warehouse.folder.path


def run_report_library(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    report: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Run all six standard reports, or one by name, and write each to its own folder, replacing the previous output.

    ``start`` and ``end`` override each report's default period. The run stops at the first failing report and leaves
    that report's previous output intact. Returns the row count of each report.
    """
    if report is not None and report not in REPORTS:
        raise ValueError(
            f"There is no report {report!r}. Choose from: {', '.join(REPORTS)}."
        )
    warehouse = Warehouse.for_job(spark, source, target)
    period_overrides = {
        bound: value
        for bound, value in (("start", start), ("end", end))
        if value is not None
    }
    row_count_dfs = []
    for name in [report] if report else REPORTS:
        input_path = (
            _ensure_current_rollup(warehouse) if name in ROLLUP_REPORTS else source
        )
        stored_table = warehouse.stored(Table(name)).replace(
            REPORTS[name](spark, input_path, **period_overrides)
        )
        row_count_dfs.append(
            stored_table.read().agg(
                F.lit(name).alias("report"), F.count("*").alias("row_count")
            )
        )
    return union_all(row_count_dfs)
