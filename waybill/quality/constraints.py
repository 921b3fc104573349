"""Schema constraint checks: required columns, ranges, unique keys, foreign keys and month partitions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import coalesce_zero
from waybill.functions.logic import all_of
from waybill.functions.times import utc_day
from waybill.operators.joins import join_sparse, with_match_flag
from waybill.operators.repeats import find_candidate_duplicate_groups
from waybill.operators.sizing import is_small
from waybill.operators.stacking import union_all
from waybill.quality.rules import (
    UNIQUE_KEYS,
    DataQualityError,
    Rules,
    dimension_rules,
    reasons,
    required_columns,
    scan_rules,
    shipment_rules,
)
from waybill.session import materialize, run_concurrently
from waybill.sources.months import (
    FIRST_MONTH,
    SHIPMENT_MONTH_COUNT,
    MonthRange,
    scan_months,
    shipment_months,
)
from waybill.sources.tables import (
    DIMENSION_BY_FOREIGN_KEY,
    FACTS,
    LANDED_SHIPMENTS,
    SCANS,
    SHIPMENTS,
    Table,
    foreign_keys,
)
from waybill.sources.warehouse import Warehouse


def with_foreign_key_rules(
    df: DataFrame, fact: Table, warehouse: Warehouse
) -> tuple[DataFrame, Rules]:
    """Look up each foreign key in its dimension. Return the joined rows and a referential integrity rule per key."""
    for key in foreign_keys(fact):
        dimension = DIMENSION_BY_FOREIGN_KEY[key]
        dimension_keys = warehouse.read(dimension).select(
            F.col(dimension.row_id).alias(key)
        )
        df = with_match_flag(df, dimension_keys, key, f"_has_{key}")
    return df, {key: F.col(f"_has_{key}") for key in foreign_keys(fact)}


def explode_rule_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in the ``rule`` column."""
    return df.filter(~all_of(rules.values())).withColumn(
        "rule", F.explode(F.split(reasons(rules), ","))
    )


def require_valid(df: DataFrame, rules: Rules) -> None:
    """Raise ``DataQualityError`` if any row violates a rule."""
    violation = explode_rule_violations(df, rules).first()
    if violation:
        raise DataQualityError(
            f"A row breaks the rule {violation.rule}: {violation.asDict()}."
        )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataQualityError`` if the rows are not unique by ``keys``."""
    duplicate = df.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise DataQualityError(
            f"Rows must be unique by {', '.join(keys)}, but found {duplicate.asDict()}."
        )


def _row_identifier_columns(table: Table) -> list[Column]:
    return [F.lit(table.name).alias("table_name"), F.col(table.row_id).alias("row_id")]


def check_violations(spark: SparkSession, source: str) -> DataFrame:
    """List each fact row once for every range, domain or cross-column rule that it violates."""
    warehouse = Warehouse(spark, source)
    return union_all(
        explode_rule_violations(warehouse.read(fact), rules).select(
            *_row_identifier_columns(fact), "rule"
        )
        for fact, rules in ((SHIPMENTS, shipment_rules()), (SCANS, scan_rules()))
    )


def reference_violations(spark: SparkSession, source: str) -> DataFrame:
    """List every foreign key value with no matching dimension row, in one pass over each fact table."""
    warehouse = Warehouse(spark, source)

    def check_foreign_keys(fact: Table) -> DataFrame:
        keys = foreign_keys(fact)
        df, rules = with_foreign_key_rules(
            warehouse.read(fact).select(fact.row_id, *keys), fact, warehouse
        )
        missing_key = F.coalesce(
            *(F.when(F.col("rule") == key, F.col(key)) for key in keys)
        )
        return explode_rule_violations(df, rules).select(
            *_row_identifier_columns(fact),
            F.col("rule").alias("column_name"),
            missing_key.alias("missing_key"),
        )

    return union_all(check_foreign_keys(fact) for fact in FACTS)


def _find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a subset of ``df`` containing all duplicates by ``keys``. Bitmaps prune most rows for integer fact keys."""
    match keys:
        case ["shipment_id", "scan_sequence" as number_col]:
            bucket = F.col("shipment_id")
        case ["shipment_id" | "scan_id" as number_col, _]:
            bucket = F.shiftright(number_col, 6)
        case _:
            return df
    bucketed = df.select(*keys, coalesce_zero(bucket).alias("neighbours"))
    candidate_buckets = materialize(
        find_candidate_duplicate_groups(bucketed, "neighbours", number_col)
    )
    return join_sparse(bucketed, candidate_buckets, "neighbours", "left_semi")


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Check the grain of every table by counting duplicate values and extra rows for each primary and business key."""
    warehouse = Warehouse(spark, source)

    def check_unique_key(table: Table, keys: list[str]) -> DataFrame:
        df = warehouse.read(table)
        key_counts = (
            (df if is_small(df) else _find_duplicate_candidates(df, keys))
            .groupBy(*keys)
            .count()
        )
        duplicate_stats = key_counts.agg(
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
            coalesce_zero(F.sum(F.col("count") - 1)).alias("surplus_rows"),
        )
        labels = (
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
        )
        return duplicate_stats.select(
            *labels, df.agg(F.count("*")).scalar().alias("row_count"), "*"
        )

    checks = (
        partial(check_unique_key, table, keys)
        for table, unique_keys in UNIQUE_KEYS.items()
        for keys in unique_keys
    )
    return union_all(run_concurrently(spark, *checks))


def rule_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of every declared rule and required column in all seven tables, including zero counts.

    A required column appears as the rule ``<column>_present``. Each table is read once.
    """
    warehouse = Warehouse(spark, source)

    def count_violations(table: Table, rules: Rules) -> DataFrame:
        rules = {
            **{
                f"{name}_present": F.col(name).isNotNull()
                for name in required_columns(table)
            },
            **rules,
        }
        violation_counts = [
            F.struct(
                F.lit(name).alias("rule"), F.count_if(~is_valid).alias("violations")
            )
            for name, is_valid in rules.items()
        ]
        summary = warehouse.read(table).agg(
            F.count("*").alias("row_count"), F.array(*violation_counts).alias("tallies")
        )
        return summary.select(
            F.lit(table.name).alias("table_name"), F.inline("tallies"), "row_count"
        )

    rules_by_table = {
        **dimension_rules(),
        SHIPMENTS: shipment_rules(),
        SCANS: scan_rules(),
    }
    return union_all(
        count_violations(table, rules) for table, rules in rules_by_table.items()
    )


def unroutable_rows(
    spark: SparkSession,
    source: str,
    *,
    first_month: str = FIRST_MONTH,
    month_count: int = SHIPMENT_MONTH_COUNT,
) -> DataFrame:
    """Before a load, find shipments and scans outside the declared month partitions, and the partition each needs."""
    warehouse = Warehouse(spark, source)
    shipment_range = shipment_months(first_month, month_count)
    scan_range = scan_months(first_month, month_count)

    def find_out_of_range(table: Table, months: MonthRange) -> DataFrame:
        event_at = F.col(months.table.month_of)
        partition = months.partition_name(utc_day(event_at))
        rejected = warehouse.read(table).filter(~months.accepts_row())
        return rejected.select(
            *_row_identifier_columns(table),
            event_at.alias("event_at"),
            partition.alias("missing_partition"),
        )

    landed = find_out_of_range(LANDED_SHIPMENTS, shipment_range).distinct()
    return union_all(
        [
            find_out_of_range(SHIPMENTS, shipment_range),
            landed,
            find_out_of_range(SCANS, scan_range),
        ]
    )
