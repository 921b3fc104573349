"""Data profiling for the fact tables: table sizes and column statistics."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from waybill.functions.bits import count_distinct_remainders
from waybill.functions.exact import coalesce_zero
from waybill.functions.text import format_size
from waybill.functions.times import format_utc_timestamp
from waybill.operators.stacking import union_all
from waybill.sources.files import list_input_files
from waybill.sources.tables import FACTS, Table
from waybill.sources.warehouse import Warehouse

COLUMN_STATISTICS = Table("column_statistics")


def _encode_as_bigint(field: StructField) -> Column:
    """Encode a column as a bigint, preserving sort order and distinctness."""
    value = F.col(field.name)
    match field.dataType:
        case IntegralType():
            return value.cast("bigint")
        case TimestampType():
            return F.unix_micros(value)
        case DecimalType(scale=scale):
            return (value * 10**scale).cast("bigint")
    raise TypeError(
        f"The column {field.name} of type {field.dataType.simpleString()} cannot be profiled."
    )


def _decode_as_string(encoded: Column, field: StructField) -> Column:
    """Decode a value from :func:`_encode_as_bigint` and format it as a string."""
    match field.dataType:
        case TimestampType():
            return format_utc_timestamp(F.timestamp_micros(encoded))
        case DecimalType(scale=scale):
            return (encoded * F.lit(Decimal(1).scaleb(-scale))).cast("string")
    return encoded.cast("string")


def _unpivot_columns(rows: DataFrame, values: Mapping[int, Column]) -> DataFrame:
    """Unpivot to one row per cell with its column ``position``. A null row with zero ``copies`` retains empty columns."""
    placeholder = rows.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("_copies")
    )
    weighted_rows = rows.withColumn("_copies", F.lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    cells = (
        F.struct(F.lit(position).alias("position"), value.alias("value"))
        for position, value in values.items()
    )
    return weighted_rows.select(
        F.inline(F.array(*cells)), F.col("_copies").alias("copies")
    )


def _aggregate_column_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge partial statistics (``copies``, ``distinct``, min and max) per column. They must cover disjoint values."""
    return partial_stats.groupBy("position").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.col("lowest").isNull(), F.col("copies"))).alias("null_count"),
        coalesce_zero(F.sum("distinct")).alias("distinct_count"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
    )


def _profile_numeric_columns(
    rows: DataFrame, columns: Mapping[int, StructField]
) -> DataFrame:
    value = F.col("value")
    # IDs and keys are dense, so packing 64 consecutive values into each bitmap shuffles far fewer rows.
    partial_stats = (
        _unpivot_columns(
            rows,
            {position: _encode_as_bigint(field) for position, field in columns.items()},
        )
        .groupBy("position", F.shiftright(value, 6))
        .agg(
            F.sum("copies").alias("copies"),
            count_distinct_remainders(value).alias("distinct"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )

    def format_stat(stat: str) -> Column:
        decoded = {
            position: _decode_as_string(F.col(stat), field)
            for position, field in columns.items()
        }
        return F.coalesce(
            *(
                F.when(F.col("position") == position, text)
                for position, text in decoded.items()
            )
        )

    return _aggregate_column_stats(partial_stats).withColumns(
        {stat: format_stat(stat) for stat in ("min_value", "max_value")}
    )


def _profile_string_columns(
    rows: DataFrame, columns: Mapping[int, StructField]
) -> DataFrame:
    value = F.col("value")
    cells = _unpivot_columns(
        rows, {position: F.col(field.name) for position, field in columns.items()}
    )
    value_counts = cells.groupBy("position", "value").agg(
        F.sum("copies").alias("copies")
    )
    per_value_stats = {
        "distinct": value.isNotNull().cast("int"),
        "lowest": value,
        "highest": value,
    }
    return _aggregate_column_stats(value_counts.withColumns(per_value_stats))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column of ``rows`` with its row, null and exact distinct counts, and min and max as strings.

    String columns are read in one pass, and integer, decimal and timestamp columns in another. Partial aggregation
    means a frequent value is shuffled only once per task.
    """
    string_fields = {
        position: field
        for position, field in enumerate(rows.schema)
        if field.dataType == StringType()
    }
    numeric_fields = {
        position: field
        for position, field in enumerate(rows.schema)
        if position not in string_fields
    }
    passes = (
        (_profile_numeric_columns, numeric_fields),
        (_profile_string_columns, string_fields),
    )
    profiles = union_all(
        profiler(rows, columns) for profiler, columns in passes if columns
    )
    return profiles.select(
        F.lit(rows.columns)[F.col("position")].alias("column_name"), "*"
    ).drop("position")


def profile_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store post-load statistics for every column of both fact tables: row, null and distinct counts, min and max."""
    warehouse = Warehouse.for_job(spark, source, target)
    profiles = (
        profile_columns(warehouse.read(fact)).select(
            F.lit(fact.name).alias("table_name"), "*"
        )
        for fact in FACTS
    )
    return warehouse.stored(COLUMN_STATISTICS).replace(union_all(profiles)).read()


def table_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Report each fact table's row count and the total size of its current data files."""
    warehouse = Warehouse(spark, source)

    def get_table_size(fact: Table) -> DataFrame:
        rows = warehouse.read(fact)
        size = coalesce_zero(list_input_files(rows).agg(F.sum("length")).scalar())
        return rows.agg(
            F.lit(fact.name).alias("table_name"),
            F.count("*").alias("row_count"),
            size.alias("size_bytes"),
        )

    return union_all(get_table_size(fact) for fact in FACTS).withColumn(
        "size_text", format_size(F.col("size_bytes"))
    )
