"""Skew-tolerant window functions over ordered groups of any size.

A window processes each group in a single task. :func:`with_window_measures` does the same for non-skewed keys, but
range-partitions each hot key into consecutive slices, evaluates the window within each slice, and uses one summary row
per slice to correct the results across slice boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.operators.sizing import HotKeys, find_hot_keys, get_shuffle_partitions
from waybill.operators.stacking import union_all
from waybill.session import materialize

SLICE_COLUMN = "_slice"


class WindowMeasure(ABC):
    """A window function that can be computed on consecutive slices of a group and then combined."""

    def __init__(self, value: Column | str) -> None:
        self.value = value

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Return the partial result for a row, treating its slice as the whole group."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate that other slices depend on. ``sort_key`` orders the rows."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Return the value carried into a slice from the summaries of the other slices."""

    def combine(self, partial_result: Column, carry: Column) -> Column:
        """Combine a row's partial result with the carried value to get its result over the whole group."""
        return F.coalesce(partial_result, carry)


class Next(WindowMeasure):
    """The value in the next row (``lead``). The value must be non-null; wrap nullable values in a struct."""

    def within(self, window: WindowSpec) -> Column:
        return F.lead(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)


class Lag(WindowMeasure):
    """The value in the previous row (``lag``). The value must be non-null; wrap nullable values in a struct."""

    def within(self, window: WindowSpec) -> Column:
        return F.lag(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lag(summary).over(summary_window)


class LastNonNull(WindowMeasure):
    """The last non-null value up to and including the current row (forward fill)."""

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(F.isnotnull(self.value), sort_key))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class RunningSum(WindowMeasure):
    """The cumulative sum up to and including the current row. The value must be non-null."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return (
            F.sum(summary).over(
                summary_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - summary
        )

    def combine(self, partial_result: Column, carry: Column) -> Column:
        return partial_result + carry


def with_window_measures(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot: HotKeys | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``key`` and sorted by ``order_by`` ascending, nulls first.

    ``order_by`` must be unique within each group. Pass ``hot`` to skip hot key detection if they are already known.
    """
    return union_all(
        part.drop(SLICE_COLUMN)
        for part in compute_window_parts(df, key, order_by, hot, **measures)
    )


def compute_window_parts(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot: HotKeys | None = None,
    **measures: WindowMeasure,
) -> list[DataFrame]:
    """Return the result of :func:`with_window_measures` in parts: non-skewed keys first, then hot keys if any.

    The first part is still partitioned by key, so aggregating it by key on its own avoids a second shuffle. The hot
    key part includes ``SLICE_COLUMN``, which increases with the sort order within each group.
    """
    if hot is None:
        hot = find_hot_keys(df, key)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    measure_cols = {
        name: measure.within(key_window) for name, measure in measures.items()
    }
    if not hot:
        return [df.withColumns(measure_cols)]
    flagged_df = hot.with_parts(df, key, "_parts")
    is_hot = F.col("_parts").isNotNull()
    non_skewed_df, skewed_df = (
        flagged_df.filter(condition).drop("_parts") for condition in (~is_hot, is_hot)
    )
    return [
        non_skewed_df.withColumns(measure_cols),
        _compute_sliced_window(skewed_df, key, order_by, measures),
    ]


def _compute_sliced_window(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to ensure both reads below see the same partitioning.
    repartitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), key, *order_by
    )
    sliced_df = materialize(
        repartitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    )

    summary_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    summary_df = sliced_df.groupBy(key, SLICE_COLUMN).agg(
        *(
            measure.summary(F.struct(*order_by)).alias(name)
            for name, measure in measures.items()
        )
    )
    carry_cols = [
        measure.carry(F.col(name), summary_window).alias(name)
        for name, measure in measures.items()
    ]
    carry_df = summary_df.select(
        F.struct(key, SLICE_COLUMN).alias("_receiver"),
        F.struct(*carry_cols).alias("_carry"),
    )

    joined_df = sliced_df.join(
        carry_df, F.struct(key, SLICE_COLUMN) == F.col("_receiver")
    )
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order_by)
    measure_cols = {
        name: measure.combine(measure.within(slice_window), F.col("_carry")[name])
        for name, measure in measures.items()
    }
    return joined_df.withColumns(measure_cols).drop("_receiver", "_carry")
