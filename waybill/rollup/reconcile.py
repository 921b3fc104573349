"""Reconciliation of the stored rollup against the shipment fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum
from waybill.functions.times import Period
from waybill.rollup.throughput import (
    GRAIN,
    THROUGHPUT,
    compute_throughput,
    read_throughput,
    refresh,
)
from waybill.sources.tables import SHIPMENTS
from waybill.sources.warehouse import Warehouse


def find_stale_rows(stored_rollup: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the facility-days where the rollup's ``shipments_out`` or ``revenue`` differs from the fact table."""

    def nest_measures(rollup: DataFrame, alias: str) -> DataFrame:
        return rollup.select(*GRAIN, F.struct("shipments_out", "revenue").alias(alias))

    stored, source = F.col("stored"), F.col("source")
    joined = nest_measures(stored_rollup, "stored").join(
        nest_measures(compute_throughput(warehouse), "source"), list(GRAIN), "full"
    )
    return joined.filter(~stored.eqNullSafe(source)).select(
        *GRAIN,
        F.when(stored.isNull(), "missing")
        .when(source.isNull(), "extra")
        .otherwise("different")
        .alias("problem"),
        stored["shipments_out"].alias("stored_shipments"),
        source["shipments_out"].alias("source_shipments"),
        stored["revenue"].alias("stored_revenue"),
        source["revenue"].alias("source_revenue"),
    )


def rollup_staleness(spark: SparkSession, source: str) -> DataFrame:
    """Compare the stored rollup's measures with the fact table to catch mismatches that row counts would miss."""
    warehouse = Warehouse(spark, source)
    return find_stale_rows(warehouse.read(THROUGHPUT), warehouse)


def regional_revenue_from_rollup(
    spark: SparkSession, source: str, *, year: int = 2025
) -> DataFrame:
    """Return a year's revenue and facility-day count per origin region from the rollup."""
    return (
        read_throughput(Warehouse(spark, source), Period.of_year(year))
        .groupBy("region")
        .agg(
            money_sum("revenue").alias("rollup_revenue"),
            F.count("*").alias("facility_days"),
        )
    )


def _aggregate_fact_revenue(warehouse: Warehouse, year: int) -> DataFrame:
    # The date comes from date_key, which may not match the row's month partition, so partitions cannot be pruned.
    # The date_key range filter still skips files with no matching dates.
    in_year = F.col("date_key").between(year * 10_000, year * 10_000 + 1231)
    return (
        warehouse.read(SHIPMENTS)
        .filter(in_year)
        .transform(warehouse.join, "date_key")
        .transform(warehouse.join, "origin_facility_key", "region")
        .groupBy("region")
        .agg(money_sum("shipping_cost").alias("fact_revenue"))
    )


def regional_revenue_from_fact(
    spark: SparkSession, source: str, *, year: int = 2025
) -> DataFrame:
    """Return a year's revenue per origin region directly from the fact table. Use when the rollup may be stale."""
    return _aggregate_fact_revenue(Warehouse(spark, source), year)


def regional_revenue(
    spark: SparkSession, source: str, target: str | None = None, *, year: int = 2025
) -> DataFrame:
    """Refresh the rollup, then reconcile a year's revenue per origin region against the fact table."""
    warehouse = Warehouse.for_job(spark, source, target)
    refresh(warehouse)
    rollup_revenue = regional_revenue_from_rollup(
        spark, warehouse.folder.path, year=year
    )
    return _aggregate_fact_revenue(warehouse, year).join(
        rollup_revenue, "region", "full"
    )
