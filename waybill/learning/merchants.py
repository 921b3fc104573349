"""Merchant clustering by shipping behaviour, as an alternative to the segments assigned by sales."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.sizing import NO_HOT_KEYS
from waybill.session import materialize, create_small_dataframe
from waybill.sources.tables import SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse

FEATURES = ("log_shipments", "log_weight", "log_value", "express_share")
# One row per cluster. Arrays are in FEATURES order, and centres are standardised as (feature - mean) / scale.
MERCHANT_CLUSTERS = Table(
    "merchant_clusters",
    (
        "cluster int",
        "centre array<double>",
        "mean array<double>",
        "scale array<double>",
    ),
)


def merchant_features(warehouse: Warehouse) -> DataFrame:
    """Compute volume, parcel weight, parcel value and express share features for each known merchant."""
    return (
        warehouse.read(SHIPMENTS)
        .filter((F.col("weight_grams") > 0) & (F.col("declared_value") >= 0))
        .transform(warehouse.join, "service_key", "is_express")
        .groupBy("customer_key")
        .agg(
            F.log(F.count("*")).alias("log_shipments"),
            F.log(F.avg("weight_grams")).alias("log_weight"),
            F.log1p(F.sum("declared_value").cast("double") / F.count("*")).alias(
                "log_value"
            ),
            F.avg(F.col("is_express").cast("int")).alias("express_share"),
        )
        .transform(warehouse.join, "customer_key", hot=NO_HOT_KEYS)
    )


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) / scale
        for name, mean, scale in zip(FEATURES, means, scales)
    ]


def _fit_clusters(features: DataFrame, clusters: int, seed: int) -> list[tuple]:
    """Fit k-means and return MERCHANT_CLUSTERS rows. With at most ``clusters`` distinct points, each becomes a centre."""
    means, stddevs = features.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    scales = [stddev or 1.0 for stddev in stddevs]
    points = features.select(
        F.array(*_standardise_features(means, scales)).alias("point")
    )
    centres = sorted(
        row.point for row in points.distinct().limit(clusters + 1).collect()
    )
    if len(centres) > clusters:
        vectors = points.select(array_to_vector("point").alias("features"))
        centres = (
            KMeans(k=clusters, seed=seed, maxIter=50, tol=0.01)
            .fit(vectors)
            .clusterCenters()
        )
    return [
        (cluster_id, list(centre), means, scales)
        for cluster_id, centre in enumerate(centres)
    ]


def _assign_clusters(features: DataFrame, clusters: DataFrame) -> DataFrame:
    candidates = []
    for row in clusters.collect():
        distance = sum(
            (value - centre) ** 2
            for value, centre in zip(
                _standardise_features(row.mean, row.scale), row.centre
            )
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(row.cluster).alias("cluster"))
        )
    nearest = (
        F.array_min(F.array(*candidates))["cluster"]
        if candidates
        else F.lit(None).cast("int")
    )
    return features.withColumn("cluster", nearest)


def cluster_merchants(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster merchants with k-means on standardised features, and store the scaling parameters and centres."""
    warehouse = Warehouse.for_job(spark, source, target)
    features = materialize(merchant_features(warehouse))
    centres = create_small_dataframe(
        spark, _fit_clusters(features, clusters, seed), MERCHANT_CLUSTERS.schema
    )
    return _assign_clusters(
        features, warehouse.stored(MERCHANT_CLUSTERS).replace(centres).read()
    )


def assign_merchant_clusters(
    spark: SparkSession, source: str, target: str
) -> DataFrame:
    """Assign every merchant, including new ones, to the nearest cluster stored in ``target``."""
    warehouse = Warehouse.for_job(spark, source, target)
    return _assign_clusters(
        merchant_features(warehouse), warehouse.read(MERCHANT_CLUSTERS)
    )
