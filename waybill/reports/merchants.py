"""Reports on merchant shipment volume and spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum, coalesce_zero, rounded_percent
from waybill.functions.times import Period, utc_day
from waybill.operators.joins import join_lookup
from waybill.operators.numbering import running_totals
from waybill.operators.sizing import NO_HOT_KEYS, materialize_if_large
from waybill.sources.tables import CUSTOMERS, SHIPMENTS
from waybill.sources.warehouse import Warehouse

TOTAL_LABEL = "(all)"
# Spend spans many orders of magnitude, so ranking uses logarithmic buckets that are each 1% wide.
_SPEND_BAND = 0.01


def _volume_and_spend(spend_alias: str) -> list[Column]:
    return [
        F.count("*").alias("shipments"),
        money_sum("shipping_cost").alias(spend_alias),
    ]


def customer_totals(
    spark: SparkSession, source: str, *, customer_key: int = 17
) -> DataFrame:
    """Return a merchant's lifetime shipment count and spend, or 0 and null if it has no shipments."""
    shipments = Warehouse(spark, source).read(SHIPMENTS)
    return shipments.filter(F.col("customer_key") == customer_key).agg(
        *_volume_and_spend("total_spend")
    )


def top_customers_by_region(
    spark: SparkSession,
    source: str,
    *,
    start: str = "2025-01-01",
    end: str = "2026-01-01",
    top: int = 5,
) -> DataFrame:
    """Return the top merchants by spend per origin region, with their share of regional spend. Ties share a rank."""
    warehouse = Warehouse(spark, source)
    spend = materialize_if_large(
        warehouse.read(SHIPMENTS, Period(start, end))
        .transform(warehouse.join, "origin_facility_key", "region")
        .groupBy("region", "customer_key")
        .agg(*_volume_and_spend("total_spend"))
        .transform(
            warehouse.join, "customer_key", "customer_name", "segment", hot=NO_HOT_KEYS
        )
    )
    # Keep rank as the only window function so each task can apply the top-N limit before the shuffle by region.
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc("total_spend")))
    top_merchants = spend.withColumn("spend_rank", rank).filter(
        F.col("spend_rank") <= top
    )
    region_totals = spend.groupBy("region").agg(
        F.sum("total_spend").alias("region_spend")
    )
    share = rounded_percent(F.col("total_spend"), F.col("region_spend"), 18, 2).alias(
        "pct_of_region"
    )
    return (
        top_merchants.join(region_totals, "region")
        .select(
            "region",
            "spend_rank",
            "customer_key",
            "customer_name",
            "segment",
            "shipments",
            "total_spend",
            share,
        )
        .orderBy("region", "spend_rank", "customer_key")
    )


def customer_spend_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank all merchants by descending lifetime spend and compute the cumulative revenue share, including ties."""
    warehouse = Warehouse(spark, source)
    shipment_totals = (
        warehouse.read(SHIPMENTS)
        .groupBy("customer_key")
        .agg(*_volume_and_spend("total_spend"))
    )
    totals = materialize_if_large(
        warehouse.read(CUSTOMERS)
        .join(shipment_totals, "customer_key", "left")
        .select(
            "customer_key",
            coalesce_zero("shipments").alias("shipments"),
            coalesce_zero("total_spend").alias("total_spend"),
        )
    )
    spend = F.col("total_spend")
    merchant_count = F.col("merchants")
    by_spend = totals.groupBy("total_spend").agg(
        F.count("*").alias("merchants"), money_sum(spend).alias("level_spend")
    )
    bucket = -F.floor(F.signum(spend) * F.log1p(F.abs(spend)) / _SPEND_BAND)
    cumulative = running_totals(
        by_spend,
        bucket,
        [spend.desc()],
        place=merchant_count,
        spend_so_far=F.col("level_spend"),
    )
    ranks = cumulative.select(
        "total_spend",
        (F.col("place") - merchant_count + 1).alias("spend_rank"),
        "spend_so_far",
    )
    total_revenue = totals.agg(F.sum(spend).cast("double")).scalar()
    share = F.try_divide(F.col("spend_so_far").cast("double"), total_revenue).alias(
        "cumulative_share"
    )
    return join_lookup(totals, ranks, "total_spend").select(
        *totals.columns, "spend_rank", share
    )


def customer_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return quarterly retention and spend for merchant cohorts defined by segment and onboarding quarter."""
    warehouse = Warehouse(spark, source)
    cohort_keys = ["segment", "cohort_quarter"]
    merchants = warehouse.read(CUSTOMERS).select(
        "customer_key",
        "segment",
        F.trunc("onboarded_date", "quarter").alias("cohort_quarter"),
    )
    cohort_sizes = merchants.groupBy(*cohort_keys).agg(
        F.count("*").alias("cohort_size")
    )
    quarterly_totals = (
        warehouse.read(SHIPMENTS)
        .groupBy(
            "customer_key", F.trunc(utc_day("shipped_at"), "quarter").alias("quarter")
        )
        .agg(*_volume_and_spend("spend"))
    )
    activity = (
        join_lookup(quarterly_totals, merchants, "customer_key", hot=NO_HOT_KEYS)
        .withColumn(
            "age_quarters",
            (F.months_between("quarter", "cohort_quarter") / 3).cast("int"),
        )
        .filter(F.col("age_quarters") >= 0)
        .groupBy(*cohort_keys, "age_quarters")
        .agg(
            F.count("*").alias("active_merchants"),
            F.sum("shipments").alias("shipments"),
            money_sum("spend").alias("spend"),
        )
    )
    retention = (F.col("active_merchants") / F.col("cohort_size")).alias("retention")
    return activity.join(cohort_sizes, cohort_keys).select(
        *cohort_keys,
        "age_quarters",
        "cohort_size",
        "active_merchants",
        "shipments",
        "spend",
        retention,
    )


def _expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """Emit each row once per grouping set of ``dimensions``, with ``TOTAL_LABEL`` in the rolled-up columns."""
    for name in dimensions:
        df = df.withColumn(name, F.explode(F.array(name, F.lit(TOTAL_LABEL))))
    return df


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return shipments, distinct merchants and revenue by year, origin region, segment and service, with all subtotals.

    Subtotals are computed from per-merchant aggregates rather than individual shipments. Each merchant has one segment,
    so distinct merchant counts are additive across segments and that subtotal is computed from the aggregated cells.
    """
    warehouse = Warehouse(spark, source)
    dimensions = ["year", "region", "service_code"]
    sum_exprs = [
        F.sum("shipments").alias("shipments"),
        money_sum("revenue").alias("revenue"),
    ]
    merchant_totals = (
        warehouse.read(SHIPMENTS)
        .transform(warehouse.join, "date_key", year=F.col("year").cast("string"))
        .transform(warehouse.join, "origin_facility_key", "region")
        .transform(warehouse.join, "service_key", "service_code")
        .groupBy("customer_key", *dimensions)
        .agg(*_volume_and_spend("revenue"))
        # Partition by merchant so the distinct count does not shuffle the expanded rows.
        .repartition("customer_key")
        .transform(warehouse.join, "customer_key", "segment", hot=NO_HOT_KEYS)
    )
    segment_totals = (
        _expand_grouping_sets(merchant_totals, *dimensions)
        .groupBy("segment", *dimensions)
        .agg(*sum_exprs, F.count_distinct("customer_key").alias("merchants"))
    )
    return (
        _expand_grouping_sets(segment_totals, "segment")
        .groupBy("year", "region", "segment", "service_code")
        .agg(sum_exprs[0], F.sum("merchants").alias("merchants"), sum_exprs[1])
    )
