"""Date spines for reports that must include days with no activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cross_join_calendar(
    df: DataFrame, calendar: DataFrame, date_column: Column | str, output_column: str
) -> DataFrame:
    """Cross join ``df`` with the calendar's distinct ``date_column`` values, added as ``output_column``.

    A calendar has only a few thousand dates regardless of fact table size, so they fit in a single array.
    """
    dates = calendar.agg(F.collect_set(date_column)).scalar()
    return df.withColumn(output_column, dates).withColumn(
        output_column, F.explode(output_column)
    )
