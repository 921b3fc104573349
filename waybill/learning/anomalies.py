"""Anomaly detection for journeys, relative to peers with the same lane and service.

Each journey has four features: stop count, rarity of its least common waypoint on the lane, duration, and longest
wait. Each feature's baseline mean and standard deviation come from delivered journeys. Most lanes have few parcels per
service, so every baseline is smoothed towards a broader prior, whose influence shrinks as the sample size grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.exact import coalesce_zero
from waybill.functions.times import MICROS_PER_HOUR, hours_between
from waybill.journeys.steps import with_previous_scan
from waybill.operators.joins import join_lookup
from waybill.operators.numbering import with_position
from waybill.operators.sizing import NO_HOT_KEYS
from waybill.operators.stacking import union_all
from waybill.session import materialize
from waybill.sources.tables import SCANS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

JOURNEY_NORMS = Table("journey_norms")

_LANE_KEYS = ["origin_code", "dest_code"]
_CORRIDOR_KEYS = ["origin_region", "dest_region"]
_PEER_GROUP_KEYS = [*_LANE_KEYS, "service_code"]
_FEATURES = ("stops", "detour", "duration", "longest_wait")
# Weight of the prior, as an equivalent number of journeys on the lane.
_PRIOR_JOURNEYS = 20
# Floor for the standard deviation. Features are log-scaled, so differences under about 10% are never anomalous.
_MIN_SPREAD = 0.1


def _smoothed_mean(total: Column, count: Column, prior_mean: Column) -> Column:
    """Return the mean ``total / count``, smoothed towards ``prior_mean``."""
    return (total + _PRIOR_JOURNEYS * prior_mean) / (count + _PRIOR_JOURNEYS)


def _aggregate_steps(steps: DataFrame) -> DataFrame:
    return steps.groupBy("shipment_id").agg(
        F.bool_or(F.col("scan_type") == "delivered").alias("delivered"),
        F.count_if("starts_visit").alias("visits"),
        F.collect_set("facility_key").alias("facilities"),
        hours_between(F.min("scanned_at"), F.max("scanned_at")).alias("journey_hours"),
        (F.greatest(F.max("gap_micros"), F.lit(0)) / MICROS_PER_HOUR).alias(
            "longest_wait_hours"
        ),
    )


def _build_journeys(warehouse: Warehouse) -> DataFrame:
    """Return one row per scanned shipment with a known lane and service."""
    scan_summaries = union_all(
        map(_aggregate_steps, with_previous_scan(warehouse.read(SCANS)))
    )
    shipments = warehouse.read(SHIPMENTS).select(
        "shipment_id", "origin_facility_key", "dest_facility_key", "service_key"
    )
    return (
        join_lookup(scan_summaries, shipments, "shipment_id", hot=NO_HOT_KEYS)
        .withColumn(
            "waypoints",
            F.array_except(
                "facilities", F.array("origin_facility_key", "dest_facility_key")
            ),
        )
        .transform(
            warehouse.join,
            "origin_facility_key",
            origin_code="facility_code",
            origin_region="region",
        )
        .transform(
            warehouse.join,
            "dest_facility_key",
            dest_code="facility_code",
            dest_region="region",
        )
        .transform(warehouse.join, "service_key", "service_code")
        .drop("facilities", "origin_facility_key", "dest_facility_key", "service_key")
    )


def _with_detour(journeys: DataFrame) -> DataFrame:
    """Add ``detour``: the negative log of the share of the lane's journeys that visit this journey's rarest waypoint."""
    # Append a null sentinel waypoint to every journey, so that its count is the total number of journeys.
    waypoint = F.explode(F.array_append("waypoints", F.lit(None).cast("bigint"))).alias(
        "waypoint"
    )
    counts = (
        journeys.select(*_CORRIDOR_KEYS, *_LANE_KEYS, waypoint)
        .groupBy(*_CORRIDOR_KEYS, *_LANE_KEYS, "waypoint")
        .count()
    )
    journey_count = F.sum(F.when(F.col("waypoint").isNull(), F.col("count")))
    corridor_visits = F.sum("count").over(
        Window.partitionBy(*_CORRIDOR_KEYS, "waypoint")
    )
    corridor_share = corridor_visits / journey_count.over(
        Window.partitionBy(*_CORRIDOR_KEYS)
    )
    share = _smoothed_mean(
        F.col("count"),
        journey_count.over(Window.partitionBy(*_CORRIDOR_KEYS, *_LANE_KEYS)),
        corridor_share,
    )
    # The list has one entry per facility, so its length is bounded by the size of the network.
    rarest_first = F.sort_array(F.collect_list(F.struct("share", "waypoint")))
    lanes = materialize(
        counts.withColumn("share", share)
        .filter(F.col("waypoint").isNotNull())
        .groupBy(*_LANE_KEYS)
        .agg(
            rarest_first["waypoint"].alias("lane_waypoints"),
            rarest_first["share"].alias("shares"),
        )
    )
    rarest_waypoint = F.get(F.array_intersect("lane_waypoints", "waypoints"), 0)
    rarest_share = F.try_element_at(
        "shares", F.array_position("lane_waypoints", rarest_waypoint).cast("int")
    )
    detour = coalesce_zero(-F.log(rarest_share)).alias("detour")
    return join_lookup(journeys, lanes, _LANE_KEYS, "left").select(
        *journeys.columns, detour
    )


def _compute_baselines(features: DataFrame) -> DataFrame:
    """Compute ``<feature>_mean`` and ``<feature>_spread`` per lane and service, smoothed towards service-wide values."""
    sums = features.groupBy(*_PEER_GROUP_KEYS).agg(
        F.count_if("delivered").alias("peers"),
        *(
            F.sum(
                F.when(F.col("delivered"), F.col(feature) ** power).otherwise(0)
            ).alias(f"{feature}_{power}")
            for feature in _FEATURES
            for power in (1, 2)
        ),
    )
    service_window = Window.partitionBy("service_code")

    def smoothed_moment(sum_column: str) -> Column:
        service_moment = F.try_divide(
            F.sum(sum_column).over(service_window), F.sum("peers").over(service_window)
        )
        return _smoothed_mean(F.col(sum_column), F.col("peers"), service_moment)

    baselines = {}
    for feature in _FEATURES:
        mean = smoothed_moment(f"{feature}_1")
        baselines[f"{feature}_mean"] = mean
        baselines[f"{feature}_spread"] = F.sqrt(
            F.greatest(smoothed_moment(f"{feature}_2") - mean**2, F.lit(_MIN_SPREAD**2))
        )
    return sums.withColumns(baselines).select(*_PEER_GROUP_KEYS, "peers", *baselines)


def _z_score(feature: str) -> Column:
    """Return a feature's absolute z-score. For undelivered journeys, values below the mean score zero."""
    z_score = (F.col(feature) - F.col(f"{feature}_mean")) / F.col(f"{feature}_spread")
    return F.greatest(z_score, F.when(F.col("delivered"), -z_score), F.lit(0.0))


def unusual_journeys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute and store baselines for each lane and service, and rank all parcels by anomaly score.

    ``score`` is the Euclidean norm of the feature z-scores, and ``main_cause`` is the feature with the largest z-score.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    log_features = {
        "stops": F.log("visits"),
        "duration": F.log1p("journey_hours"),
        "longest_wait": F.log1p("longest_wait_hours"),
    }
    features = _with_detour(materialize(_build_journeys(warehouse))).withColumns(
        log_features
    )
    baselines = (
        warehouse.stored(JOURNEY_NORMS).replace(_compute_baselines(features)).read()
    )

    z_scores = {feature: _z_score(feature) for feature in _FEATURES}
    route_score = F.hypot(z_scores["stops"], z_scores["detour"])
    timing_score = F.hypot(z_scores["duration"], z_scores["longest_wait"])
    causes = [
        F.struct(z_score.alias("size"), F.lit(feature).alias("trait"))
        for feature, z_score in z_scores.items()
    ]
    scored = join_lookup(features, baselines, _PEER_GROUP_KEYS).select(
        "shipment_id",
        *_PEER_GROUP_KEYS,
        "delivered",
        "visits",
        "journey_hours",
        F.expm1("duration_mean").alias("normal_hours"),
        route_score.alias("route_score"),
        timing_score.alias("timing_score"),
        F.hypot(route_score, timing_score).alias("score"),
        F.greatest(*causes)["trait"].alias("main_cause"),
    )
    ranked = with_position(scored, [F.desc("score"), "shipment_id"], "unusual_rank")
    return ranked.select("unusual_rank", *scored.columns)
