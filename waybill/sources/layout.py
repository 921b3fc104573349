"""Table layout: month partitioning, and repartitioning to produce large, sorted output files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from waybill.functions.times import month_key, utc_day, utc_midnight
from waybill.operators.sizing import is_small
from waybill.sources.tables import FACTS, Table

MONTH_KEY = "month_key"
# Partition value for rows with a null timestamp.
NO_MONTH = 0


def partition_timestamp(table: Table, df: DataFrame) -> Column:
    """Return the timestamp that determines each row's month partition. Dates are treated as midnight UTC."""
    is_date = isinstance(df.schema[table.month_of].dataType, DateType)
    return utc_midnight(table.month_of) if is_date else F.col(table.month_of)


def partition_month(table: Table, df: DataFrame) -> Column:
    """Return each row's partition value, as YYYYMM, for a month-partitioned table."""
    day = utc_day(partition_timestamp(table, df))
    return F.coalesce(
        month_key(F.trunc(day, "year") if table.by_year else day), F.lit(NO_MONTH)
    )


def sort_order(table: Table) -> list[Column]:
    """Return the sort expressions for rows within each file."""
    return [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name)
        for name in table.sort_by
    ]


def with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    """Add ``MONTH_KEY`` if the table is partitioned by month."""
    return (
        df.withColumn(MONTH_KEY, partition_month(table, df)) if table.month_of else df
    )


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Repartition by ``MONTH_KEY`` so that each task writes a few large files rather than one per month.

    When a fact partition spans several files, each covers its own merchant or parcel range, enabling data skipping.
    """
    if not table.month_of:
        return df
    if is_small(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, MONTH_KEY
        )
    # Unlike repartitioning, rebalancing splits a large month across as many tasks as its size requires.
    return cluster(table, df) if table in FACTS else df.hint("rebalance", MONTH_KEY)


def cluster(table: Table, df: DataFrame) -> DataFrame:
    """Range-partition by month and sort order. Sampling the range boundaries recomputes the last stage."""
    partition_columns = [MONTH_KEY] if table.month_of else []
    # The row hash lets a hot key be split across partitions.
    return df.repartitionByRange(
        *partition_columns, *sort_order(table), F.xxhash64(*df.columns)
    )
