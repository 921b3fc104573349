"""Per-group row selection using partial aggregation, which avoids shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts last by the ``order_by`` columns."""
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)
