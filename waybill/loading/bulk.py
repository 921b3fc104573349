"""Bulk loads that overwrite a fact table with the valid input rows and quarantine the rest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum
from waybill.functions.times import month_key, utc_day
from waybill.operators.joins import join_lookup
from waybill.operators.sizing import NO_HOT_KEYS
from waybill.quality.constraints import with_foreign_key_rules
from waybill.quality.rules import (
    DataQualityError,
    Rules,
    is_complete,
    reasons,
    scan_rules,
    shipment_rules,
)
from waybill.rollup.incremental import refresh_if_exists
from waybill.sources.layout import MONTH_KEY, partition_month
from waybill.sources.months import (
    FIRST_MONTH,
    SHIPMENT_MONTH_COUNT,
    MonthRange,
    scan_months,
    shipment_months,
)
from waybill.sources.stored import BUILT_FROM, StoredTable
from waybill.sources.tables import DIMENSIONS, FACILITIES, SCANS, SHIPMENTS, Table
from waybill.sources.warehouse import Warehouse


def _validate_fact_rows(
    df: DataFrame, months: MonthRange, table_rules: Rules, dimensions: Warehouse
) -> DataFrame:
    """Return the fact rows with a ``reasons`` column listing the rules that each row violates."""
    fact = months.table
    joined, foreign_key_rules = with_foreign_key_rules(df, fact, dimensions)
    rules = {
        "values_present": is_complete(fact),
        "month_declared": months.accepts_row(),
        **{f"{key}_exists": exists for key, exists in foreign_key_rules.items()},
        **table_rules,
    }
    return joined.select(*fact.columns, reasons(rules).alias("reasons"))


def _load_fact(
    warehouse: Warehouse,
    fact: Table,
    fingerprint: str,
    validate: Callable[[], DataFrame],
    strict: bool,
) -> StoredTable:
    """Quarantine invalid rows and write the rest. Skip the write if the table is up to date for ``fingerprint``."""
    if strict and (invalid_row := validate().filter(F.col("reasons") != "").first()):
        raise DataQualityError(
            f"{fact.name} was not loaded: row {invalid_row[fact.row_id]} breaks {invalid_row.reasons}."
        )
    stored = warehouse.stored(fact)
    if stored.note(BUILT_FROM) == fingerprint:
        return stored
    warehouse.require_rebuildable(fact)

    def write_quarantine(rejected: DataFrame) -> None:
        warehouse.build(fact.quarantine, fingerprint, lambda: rejected)

    return stored.replace_with_valid(
        validate(), write_quarantine, **{BUILT_FROM: fingerprint}
    )


def load_shipments(
    warehouse: Warehouse, months: MonthRange, strict: bool = False
) -> StoredTable:
    """Load valid shipments from the warehouse's source. If ``strict``, an invalid row raises before any write."""
    source = warehouse.source

    def validate() -> DataFrame:
        return _validate_fact_rows(
            source.read(SHIPMENTS), months, shipment_rules(), source
        )

    fingerprint = (
        f"{source.stamp(SHIPMENTS, *DIMENSIONS)} {months.first}+{months.count}"
    )
    return _load_fact(warehouse, SHIPMENTS, fingerprint, validate, strict)


def load_scans(
    warehouse: Warehouse, months: MonthRange, strict: bool = False
) -> StoredTable:
    """Load valid scans from the warehouse's source. A scan is valid only if its shipment exists in the warehouse."""
    source = warehouse.source

    def validate() -> DataFrame:
        shipment_ids = (
            warehouse.read(SHIPMENTS)
            .select("shipment_id", F.lit(True).alias("_shipped"))
            .distinct()
        )
        joined = join_lookup(source.read(SCANS), shipment_ids, "shipment_id", "left")
        return _validate_fact_rows(
            joined,
            months,
            {**scan_rules(), "shipment_exists": F.col("_shipped").isNotNull()},
            source,
        )

    fingerprint = f"{source.stamp(SCANS, FACILITIES)} {warehouse.stamp(SHIPMENTS)} {months.first}+{months.count}"
    return _load_fact(warehouse, SCANS, fingerprint, validate, strict)


def _summarise_load_by_month(
    warehouse: Warehouse,
    months: MonthRange,
    monthly_stats: DataFrame,
    *count_columns: str,
) -> DataFrame:
    quarantined = warehouse.read(months.table.quarantine)
    rejected_counts = quarantined.groupBy(
        partition_month(months.table, quarantined).alias(MONTH_KEY)
    ).agg(F.count("*").alias("rejected"))
    summary = (
        months.partitions(warehouse.spark)
        .join(monthly_stats, MONTH_KEY, "left")
        .join(rejected_counts, MONTH_KEY, "left")
    )
    return summary.fillna(0, [*count_columns, "rejected"]).drop(MONTH_KEY)


def load_shipments_monthly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
    strict: bool = False,
) -> DataFrame:
    """Bulk load shipments into the declared monthly partitions and summarise loaded and rejected rows per month."""
    warehouse = Warehouse.for_job(spark, source, target)
    months = shipment_months(first_month, month_count)
    shipments = load_shipments(warehouse, months, strict).read_with_month()
    refresh_if_exists(warehouse)
    monthly_stats = shipments.groupBy(MONTH_KEY).agg(
        F.count("*").alias("shipments"),
        money_sum("shipping_cost").alias("revenue"),
        F.min("shipped_at").alias("first_shipped_at"),
        F.max("shipped_at").alias("last_shipped_at"),
    )
    return _summarise_load_by_month(warehouse, months, monthly_stats, "shipments")


def load_scans_monthly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
    strict: bool = False,
) -> DataFrame:
    """Bulk load scans with a matching shipment into the declared monthly partitions and summarise each month.

    ``month_count`` is the number of shipment months; scans get three extra partitions. ``trailing_scans`` counts scans
    of parcels shipped in an earlier month.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    months = scan_months(first_month, month_count)
    scans = load_scans(warehouse, months, strict).read_with_month()
    scan_counts = scans.groupBy("shipment_id", MONTH_KEY).agg(
        F.count("*").alias("scans")
    )
    ship_month_lookup = warehouse.read(SHIPMENTS).select(
        "shipment_id", month_key(utc_day("shipped_at")).alias("shipped_in")
    )
    monthly_stats = (
        join_lookup(scan_counts, ship_month_lookup, "shipment_id", hot=NO_HOT_KEYS)
        .groupBy(MONTH_KEY)
        .agg(
            F.sum("scans").alias("scans"),
            F.count("*").alias("parcels"),
            F.sum(F.when(F.col("shipped_in") < F.col(MONTH_KEY), F.col("scans"))).alias(
                "trailing_scans"
            ),
        )
    )
    return _summarise_load_by_month(
        warehouse, months, monthly_stats, "scans", "parcels", "trailing_scans"
    )
