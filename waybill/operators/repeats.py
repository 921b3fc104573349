"""Bitmap-based detection of rare duplicates among closely spaced integers, without shuffling every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.bits import count_distinct_remainders


def find_candidate_duplicate_groups(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the ``group_col`` values for which two rows have the same ``value_col`` modulo 64.

    This catches every true duplicate but may include false positives. Each group shuffles only a count and a bitmap.
    """
    collision_count = F.count("*") - count_distinct_remainders(F.col(value_col))
    return (
        df.groupBy(group_col)
        .agg(collision_count.alias("_surplus"))
        .filter(~F.col("_surplus").eqNullSafe(0))
        .select(group_col)
    )
