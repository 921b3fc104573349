"""Exact percentiles for groups too large for ``percentile``, which buffers each group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.exact import floor_div
from waybill.functions.logic import any_of
from waybill.operators.joins import join_lookup
from waybill.operators.sizing import materialize_if_large


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_width: int,
    **percentiles: float,
) -> DataFrame:
    """Compute ``observations``, ``mean``, ``maximum`` and each named percentile of an integer column, per group.

    Percentile ``p`` (0 to 1) is linearly interpolated at the zero-based rank ``p * (n - 1)``. Null values are ignored;
    keys must be non-null. The first pass builds a histogram with bins of ``bin_width`` to find the bins containing the
    target ranks. The second pass sorts only the distinct values in those bins, at most ``bin_width`` per bin.
    """
    binned_df = df.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, floor_div(F.col(value_col), bin_width).alias("_bin")
    )
    ranks = {
        name: (F.col("observations") - 1) * fraction
        for name, fraction in percentiles.items()
    }
    contains_target_rank = any_of(
        _bin_contains(round_fn(rank))
        for rank in ranks.values()
        for round_fn in (F.floor, F.ceil)
    )
    target_bins_df = materialize_if_large(
        _build_histogram(binned_df, keys, value_col)
        .filter(contains_target_rank)
        .drop("_count")
    )

    group_cols = [*keys, "observations", "mean", "maximum"]
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    ranked_df = (
        join_lookup(binned_df, target_bins_df, [*keys, "_bin"])
        .groupBy(*group_cols, "_bin", "_first", value_col)
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_first",
            F.col("_first") + F.sum("_count").over(bin_window) - F.col("_count"),
        )
    )

    def interpolate(rank: Column) -> Column:
        lower = F.max(F.when(_bin_contains(F.floor(rank)), F.col(value_col)))
        upper = F.max(F.when(_bin_contains(F.ceil(rank)), F.col(value_col)))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return ranked_df.groupBy(*group_cols).agg(
        *(interpolate(rank).alias(name) for name, rank in ranks.items())
    )


def _bin_contains(rank: Column) -> Column:
    return (F.col("_first") <= rank) & (rank < F.col("_first") + F.col("_count"))


def _build_histogram(
    binned_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each bin's ``_count``, the rank ``_first`` of its lowest value, and its group's summary statistics."""
    bins_df = binned_df.groupBy(*keys, "_bin").agg(
        F.count("*").alias("_count"),
        F.sum(F.col(value_col).cast("double")).alias("_sum"),
        F.max(value_col).alias("_max"),
    )
    group_window = Window.partitionBy(*keys)
    observations = F.sum("_count").over(group_window)
    return bins_df.select(
        *keys,
        "_bin",
        "_count",
        (F.sum("_count").over(group_window.orderBy("_bin")) - F.col("_count")).alias(
            "_first"
        ),
        observations.alias("observations"),
        (F.sum("_sum").over(group_window) / observations).alias("mean"),
        F.max("_max").over(group_window).alias("maximum"),
    )
