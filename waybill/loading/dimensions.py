"""SCD Type 1 upserts for any dimension: attributes are overwritten and surrogate keys stay stable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.numbering import assign_keys, highest_key
from waybill.quality.constraints import require_unique, require_valid
from waybill.quality.rules import UNIQUE_KEYS, dimension_rules, with_defaults
from waybill.session import materialize
from waybill.sources.tables import DATES, DIMENSIONS, Table
from waybill.sources.warehouse import Warehouse


def upsert_dimension(
    warehouse: Warehouse, dimension: Table, incoming: DataFrame, above: int = 0
) -> DataFrame:
    """Upsert ``incoming`` (one row per business key) into a dimension and return it with each row's ``action``.

    New surrogate keys start after the dimension's maximum key or ``above``, whichever is greater. ``action`` is
    'inserted' for new rows, 'updated' if any attribute changed, and 'kept' otherwise.
    """
    (surrogate_key,), (business_key,) = UNIQUE_KEYS[dimension]
    attributes = [
        name for name in dimension.columns if name not in (surrogate_key, business_key)
    ]
    existing = warehouse.read(dimension)
    before = existing.select(
        business_key, surrogate_key, F.struct(*attributes).alias("before")
    )
    is_new = F.col("before").isNull()
    action = F.when(is_new, "inserted").when(
        F.col("before") != F.struct(*attributes), "updated"
    )
    compared = (
        incoming.select(business_key, *attributes)
        .join(before, business_key, "left")
        .withColumn("action", action)
    )
    changes = materialize(compared.filter(F.col("action").isNotNull()).drop("before"))

    max_key = max(highest_key(surrogate_key, existing), above)
    inserts = assign_keys(
        changes.filter(F.col("action") == "inserted"),
        surrogate_key,
        [business_key],
        max_key,
    )
    updates = changes.filter(F.col("action") == "updated")
    merged = warehouse.merge(
        dimension,
        updates.select(surrogate_key),
        updates.unionByName(inserts).drop("action"),
    )
    with_action = merged.read().join(
        changes.select(business_key, "action"), business_key, "left"
    )
    return with_action.fillna({"action": "kept"})


def overwrite_dimension(
    spark: SparkSession, source: str, target: str, *, name: str
) -> DataFrame:
    """Upsert a stored dimension from the table of the same name in ``source``, matching rows on the business key.

    Source surrogate keys are ignored and rows absent from ``source`` are retained. Any invalid row fails the whole job.
    """
    # The date dimension's keys are the dates themselves, so it is extended rather than merged.
    mutable_dimensions = {
        dimension.name: dimension for dimension in DIMENSIONS if dimension != DATES
    }
    if name not in mutable_dimensions:
        raise ValueError(
            f"There is no dimension {name!r} to change. Choose from: {', '.join(mutable_dimensions)}."
        )
    dimension = mutable_dimensions[name]
    incoming = with_defaults(Warehouse(spark, source).read(dimension)).drop(
        dimension.row_id
    )
    not_null_rules = {
        f"{column}_present": F.col(column).isNotNull() for column in incoming.columns
    }
    require_valid(incoming, {**not_null_rules, **dimension_rules()[dimension]})
    require_unique(incoming, UNIQUE_KEYS[dimension][1])
    return upsert_dimension(Warehouse(spark, target), dimension, incoming)
