"""Change data capture for loads and repairs, used to sync downstream copies of the fact table and audit nightly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.tables import SHIPMENTS
from waybill.sources.warehouse import Warehouse


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, key: str
) -> DataFrame:
    """Return rows that differ between two snapshots, with the ``change`` type and, for updates, ``changed_columns``.

    ``key`` must be unique in each snapshot. Deleted rows have their old values; all others have their new values.
    """
    value_columns = [name for name in new_snapshot.columns if name != key]
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in value_columns)
    )
    return (
        old_snapshot.select(key, F.struct(*value_columns).alias("old"))
        .join(
            new_snapshot.select(key, F.struct(*value_columns).alias("new")), key, "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            key,
            *(F.coalesce(new, old)[name].alias(name) for name in value_columns),
            change_type.alias("change"),
            F.when(change_type == "updated", changed_columns).alias("changed_columns"),
        )
    )


def shipment_changes(
    spark: SparkSession, source: str, *, since_version: int | None = None
) -> DataFrame:
    """Return shipments inserted, updated or deleted since ``since_version``, which defaults to the previous version.

    Only directories that differ between the two versions are read. Each row includes the current ``version``, which
    consumers pass as ``since_version`` on their next call. Version 0 is the empty table.
    """
    current = Warehouse(spark, source).stored(SHIPMENTS)
    latest_version = current.version.number
    since_version = latest_version - 1 if since_version is None else since_version
    if not 0 <= since_version <= latest_version:
        raise ValueError(
            f"{current.path} has {latest_version} versions, so there are no changes since {since_version}."
        )
    baseline = current.as_of(since_version)
    changes = diff_snapshots(
        baseline.read_unshared(current), current.read_unshared(baseline), "shipment_id"
    )
    return changes.withColumn("version", F.lit(latest_version))
