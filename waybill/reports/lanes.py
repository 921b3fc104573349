"""Reports on lanes (origin-destination facility pairs)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum
from waybill.functions.parcels import is_sla_breached, transit_micros
from waybill.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, Period
from waybill.operators.percentiles import exact_percentiles
from waybill.sources.tables import SHIPMENTS
from waybill.sources.warehouse import Warehouse

LANE_KEYS = ["origin_facility_key", "dest_facility_key"]

# Gives a one-sided confidence level of about 97.5%.
_Z_SCORE = 2
# Roughly the square root of the number of input splits in a 100 TB fact table.
_NUM_MERGE_GROUPS = 1000


def lane_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return volume, revenue, cost per kilogram, SLA breaches and exact median transit time for each lane."""
    warehouse = Warehouse(spark, source)
    shipments = (
        warehouse.read(SHIPMENTS)
        .transform(warehouse.join, "service_key", "sla_hours")
        .withColumn("transit", F.when(transit_micros() >= 0, transit_micros()))
    )
    revenue = money_sum("shipping_cost")
    total_grams = F.sum("weight_grams")
    totals = shipments.groupBy(*LANE_KEYS).agg(
        F.count("*").alias("shipments"),
        revenue.alias("revenue"),
        F.when(total_grams > 0, revenue.cast("double") / (total_grams / 1000)).alias(
            "cost_per_kg"
        ),
        F.count("transit").alias("timed"),
        F.count_if(is_sla_breached()).alias("breaches"),
    )
    medians = exact_percentiles(
        shipments, LANE_KEYS, "transit", MICROS_PER_MINUTE, median=0.5
    )
    median_hours = (F.col("median") / MICROS_PER_HOUR).alias("median_transit_hours")
    return (
        totals.join(medians, LANE_KEYS, "left")
        .transform(warehouse.join, "origin_facility_key", origin_code="facility_code")
        .transform(warehouse.join, "dest_facility_key", dest_code="facility_code")
        .select(
            "origin_code",
            "dest_code",
            "shipments",
            "revenue",
            "cost_per_kg",
            "timed",
            "breaches",
            median_hours,
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = _Z_SCORE**2
    margin = _Z_SCORE * F.sqrt(successes * (1 - successes / trials) + z_squared / 4)
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def carrier_choice(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Rank active carriers for each region pair and service to guide carrier selection.

    Includes delivered and lost parcels. Carriers are ranked by ``assured_rate``, the Wilson lower bound of the on-time
    rate, so a small sample such as 3 out of 3 does not outrank 970 out of 1,000.
    """
    warehouse = Warehouse(spark, source)
    is_lost = F.col("status") == "lost"
    market_keys = ["origin_region", "dest_region", "service_code"]
    return (
        warehouse.read(SHIPMENTS, Period(start, end))
        .filter(is_lost | (transit_micros() >= 0))
        .transform(warehouse.join, "carrier_key", "carrier_code", "is_active")
        .filter("is_active")
        .transform(warehouse.join, "origin_facility_key", origin_region="region")
        .transform(warehouse.join, "dest_facility_key", dest_region="region")
        .transform(warehouse.join, "service_key", "service_code", "sla_hours")
        .groupBy(*market_keys, "carrier_code")
        .agg(
            F.count("*").alias("parcels"),
            F.count_if(~is_lost & ~is_sla_breached()).alias("on_time"),
            (F.sum("shipping_cost").cast("double") / F.count("*")).alias("mean_cost"),
        )
        .withColumn(
            "assured_rate", _wilson_lower_bound(F.col("on_time"), F.col("parcels"))
        )
        .withColumn(
            "choice",
            F.rank().over(
                Window.partitionBy(*market_keys).orderBy(F.desc("assured_rate"))
            ),
        )
    )


def _find_heavy_hitter_candidates(
    df: DataFrame, column: str, min_share: float
) -> DataFrame:
    """Return up to ``2 / min_share`` candidate values, including all that occur in at least ``min_share`` of rows.

    Per-task sketches are merged in two levels so that no task receives a sketch from every input split.
    """
    # This sketch size bounds each value's frequency error to a quarter of min_share.
    sketch_size = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    merge_groups = df.select(
        column, (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("merger")
    ).groupBy("merger")
    sketches = merge_groups.agg(
        F.expr(f"approx_top_k_accumulate({column}, {sketch_size}) AS summary")
    )
    merged_sketch = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {sketch_size}) AS summary")
    )
    return merged_sketch.select(
        F.explode(F.expr(f"approx_top_k_estimate(summary, {top_k}).item")).alias(column)
    )


def approx_heavy_flows(
    spark: SparkSession, source: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find merchant-lane flows with at least ``min_share`` of all parcels. ``min_share`` must be 0.0002 or more.

    There are almost as many flows as parcels, so counting them all would shuffle the entire fact table. Instead, a
    fixed-size frequent-items sketch selects candidates, and a second pass computes exact counts for those only.
    """
    flow_keys = ["customer_key", *LANE_KEYS]
    shipments = (
        Warehouse(spark, source)
        .read(SHIPMENTS)
        .select(*flow_keys, F.xxhash64(*flow_keys).alias("flow_hash"))
    )
    candidates = _find_heavy_hitter_candidates(shipments, "flow_hash", min_share)
    total_shipments = shipments.agg(F.count("*")).scalar()
    return (
        shipments.join(F.broadcast(candidates), "flow_hash", "left_semi")
        .groupBy(*flow_keys)
        .agg(F.count("*").alias("shipments"))
        .filter(F.col("shipments") / total_shipments >= min_share)
    )
