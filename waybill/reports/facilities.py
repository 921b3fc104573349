"""Utilisation and volume reports for facilities and regions. All but the weekly report read the daily rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.exact import (
    coalesce_zero,
    rounded_div,
    rounded_percent,
    rounded_ratio,
    truncated_div,
)
from waybill.functions.times import Period
from waybill.operators.dense import cross_join_calendar
from waybill.rollup.throughput import read_throughput
from waybill.sources.tables import DATES, FACILITIES, SHIPMENTS
from waybill.sources.warehouse import Warehouse

# Exactly 52 weeks, so the prior-year week also starts on a Monday.
_YEAR_OVER_YEAR_OFFSET_DAYS = 364


def _percentile_as_percent(sorted_values: Column, percentile: int) -> Column:
    """Return an interpolated percentile of decimals, times 100, to one decimal place. Doubles would misround ties."""
    scaled_rank = (F.size(sorted_values) - 1) * percentile
    index = truncated_div(scaled_rank, 100).cast("int")
    weight = scaled_rank % 100
    lower = F.get(sorted_values, index)
    upper = F.get(sorted_values, index + 1)
    return F.round(lower * (100 - weight) + coalesce_zero(upper) * weight, 1).cast(
        "decimal(14,1)"
    )


def facility_utilisation(
    spark: SparkSession,
    source: str,
    *,
    start: str = "2025-01-01",
    end: str = "2026-01-01",
    top: int = 20,
) -> DataFrame:
    """Return the most utilised facilities in a period, with mean, median and p95 utilisation and failure rate.

    Facilities with the same name and region are grouped together.
    """
    day_count = F.count("*")
    total_shipments = F.sum("shipments_out")
    # The list stays small: the rollup has at most 366 rows per facility and year, regardless of volume.
    daily_values = F.sort_array(F.collect_list("capacity_utilisation"))
    return (
        read_throughput(Warehouse(spark, source), Period(start, end))
        .groupBy("region", "facility_name")
        .agg(
            day_count.alias("days_observed"),
            rounded_percent(F.sum("capacity_utilisation"), day_count, 14, 1).alias(
                "avg_utilisation_pct"
            ),
            _percentile_as_percent(daily_values, 50).alias("median_utilisation_pct"),
            _percentile_as_percent(daily_values, 95).alias("p95_utilisation_pct"),
            total_shipments.alias("total_shipments"),
            rounded_percent(F.sum("failed"), total_shipments, 6, 3).alias(
                "failure_rate_pct"
            ),
        )
        .orderBy(F.desc("avg_utilisation_pct"), "region", "facility_name")
        .limit(top)
    )


def peak_season_effect(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compare volume per facility-day and delay rate between peak season and normal days, in each origin region."""

    def aggregate_season(in_season: Column) -> tuple[Column, Column, Column]:
        return tuple(
            F.sum(F.when(in_season, value))
            for value in (F.lit(1), F.col("shipments_out"), F.col("delayed"))
        )

    peak_days, peak_volume, peak_delayed = aggregate_season(F.col("is_peak_season"))
    normal_days, normal_volume, normal_delayed = aggregate_season(
        ~F.col("is_peak_season")
    )
    multiplier = rounded_ratio(
        peak_volume.cast("decimal(19,0)") * normal_days,
        normal_volume.cast("decimal(19,0)") * peak_days,
        12,
        2,
    )
    return (
        read_throughput(Warehouse(spark, source), Period(start, end))
        .groupBy("region")
        .agg(
            rounded_div(peak_volume, peak_days).alias("avg_daily_peak"),
            rounded_div(normal_volume, normal_days).alias("avg_daily_normal"),
            multiplier.alias("peak_multiplier"),
            rounded_percent(peak_delayed, peak_volume, 5, 2).alias("peak_delay_pct"),
            rounded_percent(normal_delayed, normal_volume, 5, 2).alias(
                "normal_delay_pct"
            ),
        )
        .orderBy(F.desc_nulls_first("peak_multiplier"), "region")
    )


def capacity_overload_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find streaks of consecutive days on which a facility operated at or above its rated capacity."""
    volume = F.col("shipments_out")
    capacity = F.col("capacity_per_day")
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = F.unix_date("full_date") - F.row_number().over(
        Window.partitionBy("facility_code").orderBy("full_date")
    )
    return (
        read_throughput(Warehouse(spark, source))
        .filter(volume >= capacity)
        .withColumn("run", streak_id)
        .groupBy("facility_code", "run")
        .agg(
            F.min("full_date").alias("first_day"),
            F.max("full_date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum(volume).alias("shipments"),
            F.sum(volume - capacity).alias("excess_shipments"),
            F.max(volume).alias("peak_shipments"),
        )
        .drop("run")
    )


def weekly_volume(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly volume per origin region, with weekend and express counts and year-over-year growth."""
    warehouse = Warehouse(spark, source)
    week_start = F.trunc("full_date", "week")
    shipments = (
        warehouse.read(SHIPMENTS)
        .transform(warehouse.join, "date_key", "is_weekend", week_start=week_start)
        .transform(warehouse.join, "origin_facility_key", "region")
        .transform(warehouse.join, "service_key", "is_express")
        .select(
            "region",
            "week_start",
            "is_weekend",
            "is_express",
            F.lit(True).alias("is_shipment"),
        )
    )
    regions = warehouse.read(FACILITIES).select("region").distinct()
    week_spine = cross_join_calendar(
        regions, warehouse.read(DATES), week_start, "week_start"
    )
    weekly = (
        shipments.unionByName(week_spine, allowMissingColumns=True)
        .groupBy("region", "week_start")
        .agg(
            F.count_if("is_shipment").alias("shipments"),
            F.count_if("is_weekend").alias("weekend_shipments"),
            F.count_if("is_express").alias("express_shipments"),
        )
    )
    region_window = Window.partitionBy("region").orderBy(F.unix_date("week_start"))
    prior_year_volume = F.sum("shipments").over(
        region_window.rangeBetween(
            -_YEAR_OVER_YEAR_OFFSET_DAYS, -_YEAR_OVER_YEAR_OFFSET_DAYS
        )
    )
    growth = F.try_divide(F.col("shipments") - prior_year_volume, prior_year_volume)
    return weekly.withColumns(
        {"year_ago_shipments": prior_year_volume, "growth": growth}
    )
