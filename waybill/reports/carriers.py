"""Carrier performance reports: SLA breaches, volume, backlog and transit time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.exact import (
    WIDE_DECIMAL,
    money_sum,
    coalesce_zero,
    rounded_div,
    rounded_percent,
    rounded_ratio,
)
from waybill.functions.parcels import (
    is_sla_breached,
    due_at,
    is_open_shipment,
    transit_micros,
)
from waybill.functions.times import MICROS_PER_HOUR, Period, utc_day, utc_month
from waybill.operators.dense import cross_join_calendar
from waybill.sources.tables import CARRIERS, DATES, SHIPMENTS
from waybill.sources.warehouse import Warehouse

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def carrier_sla(
    spark: SparkSession,
    source: str,
    *,
    start: str = "2025-01-01",
    end: str = "2026-01-01",
    min_shipments: int = 1000,
) -> DataFrame:
    """Compute the service SLA breach rate and mean transit time of delivered parcels per carrier and quarter.

    ``reported`` flags groups with more than ``min_shipments`` parcels, enough volume to publish their rates.
    """
    warehouse = Warehouse(spark, source)
    shipment_count = F.count("*")
    breach_count = F.count_if(is_sla_breached())
    total_transit = F.sum(transit_micros().cast("decimal(18,0)"))
    mean_hours = rounded_ratio(
        total_transit,
        F.count("delivered_at").cast(WIDE_DECIMAL) * MICROS_PER_HOUR,
        12,
        1,
    )
    return (
        warehouse.read(SHIPMENTS, Period(start, end))
        .filter(F.col("status") == "delivered")
        .transform(warehouse.join, "service_key", "sla_hours")
        .transform(warehouse.join, "date_key", "year", "quarter")
        .transform(warehouse.join, "carrier_key", "carrier_code")
        .groupBy("year", "quarter", "carrier_code")
        .agg(
            shipment_count.alias("shipments"),
            breach_count.alias("sla_breaches"),
            rounded_percent(breach_count, shipment_count, 5, 2).alias("breach_pct"),
            mean_hours.alias("avg_transit_hours"),
            (shipment_count > min_shipments).alias("reported"),
        )
    )


def published_carrier_sla(
    spark: SparkSession,
    source: str,
    *,
    start: str = "2025-01-01",
    end: str = "2026-01-01",
    min_shipments: int = 1000,
) -> DataFrame:
    """Return the carrier SLA report for groups above the volume threshold, highest breach rate first in each quarter."""
    sla_report = carrier_sla(
        spark, source, start=start, end=end, min_shipments=min_shipments
    )
    return (
        sla_report.filter("reported")
        .drop("reported")
        .orderBy("year", "quarter", F.desc("breach_pct"), "carrier_code")
    )


def sla_breach_counts(
    spark: SparkSession,
    source: str,
    *,
    start: str = "2025-07-01",
    end: str = "2025-10-01",
) -> DataFrame:
    """Count late deliveries per carrier for parcels shipped in a period, regardless of status, in descending order."""
    warehouse = Warehouse(spark, source)
    return (
        warehouse.read(SHIPMENTS, Period(start, end))
        .filter(F.col("delivered_at").isNotNull())
        .transform(warehouse.join, "service_key", "sla_hours")
        .filter(is_sla_breached())
        .transform(warehouse.join, "carrier_key", "carrier_code")
        .groupBy("carrier_code")
        .agg(F.count("*").alias("breaches"))
        .orderBy(F.desc("breaches"), "carrier_code")
    )


def carrier_monthly_trend(
    spark: SparkSession,
    source: str,
    *,
    start: str = "2024-01-01",
    end: str = "2026-01-01",
) -> DataFrame:
    """Compute each carrier's monthly volume, month-over-month change and three-month rolling average.

    Months without shipments have no row, so the window calculations skip them.
    """
    warehouse = Warehouse(spark, source)
    monthly = (
        warehouse.read(SHIPMENTS, Period(start, end))
        .transform(warehouse.join, "carrier_key", "carrier_code")
        .groupBy("carrier_code", utc_month("shipped_at").alias("month"))
        .agg(F.count("*").alias("shipments"))
    )
    carrier_window = Window.partitionBy("carrier_code").orderBy("month")
    rolling_window = carrier_window.rowsBetween(-2, 0)
    previous_volume = F.lag("shipments").over(carrier_window)
    change = F.col("shipments") - previous_volume
    trend_columns = {
        "prev_month": previous_volume,
        "change": change,
        "pct_change": rounded_percent(change, previous_volume, 18, 1),
        "rolling_3mo_avg": rounded_div(
            F.sum("shipments").over(rolling_window), F.count("*").over(rolling_window)
        ),
    }
    return monthly.withColumns(trend_columns).orderBy("carrier_code", "month")


def approx_transit_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p95 and p99 transit time per carrier and service using mergeable quantile sketches."""
    warehouse = Warehouse(spark, source)
    quantiles = {"p50_hours": 0.5, "p95_hours": 0.95, "p99_hours": 0.99}
    estimates = F.percentile_approx(
        transit_micros() / MICROS_PER_HOUR,
        list(quantiles.values()),
        _PERCENTILE_ACCURACY,
    )
    return (
        warehouse.read(SHIPMENTS)
        .filter(transit_micros() >= 0)
        .transform(warehouse.join, "carrier_key", "carrier_code")
        .transform(warehouse.join, "service_key", "service_code")
        .groupBy("carrier_code", "service_code")
        .agg(
            F.count("*").alias("shipments"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _compute_backlog_deltas(warehouse: Warehouse) -> DataFrame:
    """Return the deltas to each carrier's open parcels, overdue parcels and open value, dated by ``full_date``."""
    intervals = (
        warehouse.read(SHIPMENTS)
        .filter(is_open_shipment() | (utc_day("delivered_at") > utc_day("shipped_at")))
        .transform(warehouse.join, "service_key", "sla_hours")
        .groupBy(
            "carrier_key",
            utc_day("shipped_at").alias("opens"),
            utc_day(due_at()).alias("falls_due"),
            utc_day("delivered_at").alias("closes"),
        )
        .agg(
            F.count("*").alias("parcels"),
            money_sum("declared_value", 22).alias("value"),
        )
    )
    parcels, value = F.col("parcels"), F.col("value")
    overdue = F.when(F.col("closes") <= F.col("falls_due"), 0).otherwise(parcels)

    def build_delta(
        date_col: str, open_delta: Column, overdue_delta: Column, value_delta: Column
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("full_date"),
            open_delta.alias("open_parcels"),
            overdue_delta.alias("overdue_parcels"),
            value_delta.alias("open_value"),
        )

    deltas = F.array(
        build_delta("opens", parcels, F.lit(0), value),
        build_delta("falls_due", F.lit(0), overdue, F.lit(0)),
        build_delta("closes", -parcels, -overdue, -value),
    )
    return intervals.select("carrier_key", F.inline(deltas)).filter(
        F.col("full_date").isNotNull()
    )


def daily_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Compute each carrier's open parcels, overdue parcels and open value at the end of every day.

    A parcel enters the backlog on one day and leaves it on another. The backlog is the running sum of these deltas,
    so the processing cost per parcel does not depend on how long it stays open.
    """
    warehouse = Warehouse(spark, source)
    measures = ("open_parcels", "overdue_parcels", "open_value")
    carriers = warehouse.read(CARRIERS).select("carrier_key", "carrier_code")
    date_spine = cross_join_calendar(
        carriers, warehouse.read(DATES), "full_date", "full_date"
    )
    daily_deltas = (
        _compute_backlog_deltas(warehouse)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("carrier_key", "full_date")
        .agg(
            F.max("carrier_code").alias("carrier_code"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    running_window = Window.partitionBy("carrier_key").orderBy("full_date")
    return (
        daily_deltas.select(
            "carrier_code",
            "full_date",
            *(
                coalesce_zero(F.sum(name).over(running_window)).alias(name)
                for name in measures
            ),
        )
        .filter(F.col("carrier_code").isNotNull())
        .withColumn("open_value", F.col("open_value").cast("decimal(22,2)"))
    )
