"""Validate landed customer changes and upsert them into the customer dimension (SCD Type 1)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.loading.dimensions import upsert_dimension
from waybill.loading.ledger import ChangeLedger
from waybill.operators.sizing import materialize_if_large
from waybill.quality.rules import SEGMENTS, is_country_code
from waybill.session import run_concurrently
from waybill.sources.tables import CUSTOMERS, LANDED_CUSTOMERS
from waybill.sources.warehouse import Warehouse

APPLIED_CHANGES = ChangeLedger(LANDED_CUSTOMERS, "customer_code")

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def _parse_onboarded_date() -> Column:
    """Parse the landed ``onboarded_date``, returning null unless it is a valid date in strict YYYY-MM-DD format."""
    raw_date = F.col("onboarded_date")
    return F.when(raw_date.rlike(_DATE_PATTERN), raw_date.try_cast("date"))


def _validation_errors() -> dict[str, Column]:
    """Map each validated column to an expression giving its error code, or null if the value is valid."""
    value_errors = {
        "segment": F.when(~F.col("segment").isin(*SEGMENTS), "bad_value"),
        "country_code": F.when(~is_country_code("country_code"), "bad_type"),
        "onboarded_date": F.when(_parse_onboarded_date().isNull(), "bad_type"),
    }
    required_columns = [
        name for name in LANDED_CUSTOMERS.columns if name != LANDED_CUSTOMERS.row_id
    ]
    return {
        name: F.when(F.col(name).isNull(), "missing").otherwise(value_errors.get(name))
        for name in required_columns
    }


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass validation, with ``onboarded_date`` cast to a date. Duplicates are retained."""
    return changes.filter(
        F.coalesce(*_validation_errors().values()).isNull()
    ).withColumn("onboarded_date", _parse_onboarded_date())


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes with their raw values and ``reasons`` formatted as ``column:error``."""
    reasons = F.concat_ws(
        ",",
        *(
            F.concat(F.lit(f"{name}:"), error)
            for name, error in _validation_errors().items()
        ),
    )
    return (
        changes.withColumn("reasons", reasons).filter(F.col("reasons") != "").distinct()
    )


def apply_landed_customers(
    warehouse: Warehouse, changes: DataFrame, above: int = 0
) -> DataFrame:
    """Upsert the latest valid change for each customer and quarantine invalid changes.

    New surrogate keys start after the dimension's maximum key or ``above``, whichever is greater. Returns the dimension
    with each row's ``action``.
    """
    latest_changes = materialize_if_large(
        APPLIED_CHANGES.winners(get_valid_changes(changes), warehouse)
    )
    merged, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_dimension(warehouse, CUSTOMERS, latest_changes, above),
        lambda: warehouse.append_missing(
            LANDED_CUSTOMERS.quarantine, get_rejected_changes(changes), "change_id"
        ),
    )
    APPLIED_CHANGES.record(latest_changes, warehouse)
    return merged


def validate_landed_customers(spark: SparkSession, source: str) -> DataFrame:
    """Report the values in landed customer changes that are missing or fail a type or domain check."""

    def build_error_struct(column: str, error: Column) -> Column:
        raw_value = F.col(column).cast("string")
        return F.struct(
            F.lit(column).alias("column_name"),
            error.alias("problem"),
            raw_value.alias("raw_value"),
        )

    errors = F.array(
        *(
            build_error_struct(column, error)
            for column, error in _validation_errors().items()
        )
    )
    changes = Warehouse(spark, source).read(LANDED_CUSTOMERS)
    return (
        changes.select("change_id", F.inline(errors))
        .filter(F.col("problem").isNotNull())
        .distinct()
    )


def overwrite_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge landed changes into the customer dimension, overwriting attributes and preserving surrogate keys.

    Returns the updated dimension. ``action`` indicates whether each customer was inserted, updated or kept.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    return apply_landed_customers(warehouse, warehouse.read(LANDED_CUSTOMERS))
