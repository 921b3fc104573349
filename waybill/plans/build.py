"""Initial warehouse build from exported tables or synthetic data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.logic import all_of
from waybill.loading.bulk import load_scans, load_shipments
from waybill.operators.stacking import union_all
from waybill.quality.constraints import require_unique, require_valid
from waybill.quality.rules import UNIQUE_KEYS, dimension_rules, with_defaults
from waybill.rollup.incremental import refresh_incrementally
from waybill.rollup.throughput import THROUGHPUT, refresh
from waybill.session import run_concurrently
from waybill.sources.months import (
    FIRST_MONTH,
    SHIPMENT_MONTH_COUNT,
    scan_months,
    shipment_months,
)
from waybill.sources.stored import BUILT_FROM, ROW_COUNT, StoredTable
from waybill.sources.tables import (
    CARRIERS,
    CUSTOMERS,
    DATES,
    DIMENSIONS,
    FACILITIES,
    FACTS,
    SCANS,
    SERVICES,
    SHIPMENTS,
    Table,
)
from waybill.sources.warehouse import Warehouse
from waybill.synthetic import dimensions, facts


def _validate_dimension(df: DataFrame, dimension: Table) -> None:
    """Raise if ``df`` violates the dimension's rules or unique keys. Duplicate keys or codes would fan out joins."""
    rules = dimension_rules()[dimension]
    unique_keys = UNIQUE_KEYS[dimension]
    duplicate_counts = (
        F.count("*") - F.count_distinct(F.struct(*key)) for key in unique_keys
    )
    if any(df.agg(F.count_if(~all_of(rules.values())), *duplicate_counts).first()):
        require_valid(df, rules)
        for key in unique_keys:
            require_unique(df, key)


def _prepare_dimension(
    warehouse: Warehouse, dimension: Table
) -> Callable[[], StoredTable]:
    """Validate a source dimension unless it is already loaded, and return a callable that writes it."""
    fingerprint = warehouse.source.stamp(dimension)
    df = with_defaults(warehouse.source.read(dimension))
    if warehouse.stored(dimension).note(BUILT_FROM) != fingerprint:
        _validate_dimension(df, dimension)
    return partial(warehouse.build, dimension, fingerprint, lambda: df)


def _row_count(stored_table: StoredTable) -> Column:
    """Return the table's row count, reusing the count recorded at write time if available."""
    recorded_count = stored_table.note(ROW_COUNT) if stored_table.exists else 0
    return (
        stored_table.read().agg(F.count("*")).scalar()
        if recorded_count is None
        else F.lit(recorded_count).cast("bigint")
    )


def _build_table_inventory(warehouse: Warehouse) -> DataFrame:
    def summarise_table(table: Table) -> DataFrame:
        stored_table = warehouse.stored(table)
        return warehouse.spark.range(1, numPartitions=1).select(
            F.lit(table.name).alias("table_name"),
            _row_count(stored_table).alias("rows_stored"),
            _row_count(warehouse.stored(table.quarantine)).alias("rows_rejected"),
            F.lit(len(stored_table.months) if table in FACTS else None)
            .cast("int")
            .alias("months"),
        )

    return union_all(
        summarise_table(table) for table in (*DIMENSIONS, *FACTS, THROUGHPUT)
    )


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
) -> DataFrame:
    """Build the full star schema: write the dimensions, load the valid facts by month, and refresh the rollup.

    Invalid fact rows go to quarantine tables. Each table records the input it was built from, so rerunning an
    interrupted build skips completed steps. The build fails before any write if a dimension is invalid or if loads or
    corrections have been applied since the last build. Returns the stored and rejected row counts for each table.
    """
    warehouse = Warehouse.for_job(spark, source, target)
    warehouse.require_rebuildable(*DIMENSIONS, *FACTS)
    dimension_writers = run_concurrently(
        spark, *(partial(_prepare_dimension, warehouse, table) for table in DIMENSIONS)
    )
    run_concurrently(spark, *dimension_writers)
    load_shipments(warehouse, shipment_months(first_month, month_count))
    load_scans(warehouse, scan_months(first_month, month_count))
    refresh_incrementally(warehouse)
    return _build_table_inventory(warehouse)


def generate_warehouse(
    spark: SparkSession,
    target: str,
    *,
    shipments: int = 2_000_000,
    facilities: int = 60,
    customers: int = 5000,
    first_day: str = "2023-01-01",
    last_day: str = "2025-12-31",
    seed: int = 1,
) -> DataFrame:
    """Populate a new warehouse with synthetic data, about five scans per shipment. Deterministic for a given seed."""
    warehouse = Warehouse(spark, target)
    synthetic_dfs = {
        DATES: dimensions.generate_calendar(spark, first_day, last_day),
        CARRIERS: dimensions.generate_carriers(spark),
        SERVICES: dimensions.generate_service_levels(spark),
        FACILITIES: dimensions.generate_facilities(spark, facilities, seed),
        CUSTOMERS: dimensions.generate_customers(spark, customers, seed),
    }
    shipment_ids_df = spark.range(1, shipments + 1).toDF("shipment_id")
    synthetic_dfs[SHIPMENTS] = facts.generate_shipments(
        shipment_ids_df, synthetic_dfs[DATES], facilities, customers, seed
    )
    synthetic_dfs[SCANS] = facts.generate_scans(
        synthetic_dfs[SHIPMENTS], synthetic_dfs[FACILITIES], seed
    )
    run_concurrently(
        spark,
        *(
            partial(warehouse.stored(table).replace, df)
            for table, df in synthetic_dfs.items()
        ),
    )
    refresh(warehouse)
    return _build_table_inventory(warehouse)
