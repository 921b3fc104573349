"""Merge-on-read tables with one row per parcel, updated incrementally by each micro-batch.

Parquet files are immutable, so updating a few rows rewrites their month partitions. On a large table, that is too
expensive to do for every batch. Changes are instead written to a pending table, which readers merge with the base
table. They are compacted into the base table once they are large enough to justify a rewrite, so write volume scales
with the stream rather than the table size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.sizing import materialize_if_large, estimate_input_bytes
from waybill.sources.stored import StoredTable
from waybill.sources.tables import Table
from waybill.sources.warehouse import Warehouse
from waybill.streaming.runner import MicroBatch

# Metadata key on both tables for the last compacted batch ID. If the pending table's value is behind the base table's,
# its changes have already been compacted.
_COMPACTED_BATCH_MARKER = "settled_batch"


def _has_pending_changes(pending: StoredTable, base: StoredTable) -> bool:
    return pending.exists and pending.note(_COMPACTED_BATCH_MARKER) == base.note(
        _COMPACTED_BATCH_MARKER
    )


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one row per ``key``.

    ``combine`` must reduce rows with the table's schema to one per key, regardless of their order. Pending changes are
    compacted into the base table, ``settled``, when their files reach ``settle_share`` of its size.
    """

    settled: Table
    key: str
    combine: Callable[[DataFrame], DataFrame]
    settle_share: float = 0.05

    @property
    def pending(self) -> Table:
        """The table of changes awaiting compaction."""
        return Table(
            f"{self.settled.name}_pending", self.settled.fields, sort_by=(self.key,)
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table as of the latest batch. Filters on the key are pushed down to both underlying tables."""
        # Open the pending table first, so that changes compacted in between are found in the base table.
        pending = warehouse.stored(self.pending)
        base = warehouse.stored(self.settled)
        if not _has_pending_changes(pending, base):
            return base.read()
        # Merging requires a sort, so skip it for the many base rows that have no changes.
        base_df, changes_df = base.read(), pending.read()
        keys_df = changes_df.select(F.col(self.key).alias("_key"))
        join_condition = F.col(self.key).eqNullSafe(F.col("_key"))
        merged_df = self.combine(
            changes_df.unionByName(base_df.join(keys_df, join_condition, "left_semi"))
        )
        return base_df.join(keys_df, join_condition, "left_anti").unionByName(merged_df)

    def update(self, batch: MicroBatch, df: DataFrame) -> None:
        """Upsert ``df`` into the table. Replaying a batch is idempotent, including after a restart."""
        if batch.is_in(self.settled):
            return
        pending = batch.warehouse.stored(self.pending)
        base = batch.warehouse.stored(self.settled)
        if not base.exists:
            batch.merge(
                self.settled,
                adding=self.combine(df),
                **{_COMPACTED_BATCH_MARKER: batch.number},
            )
            return
        if _has_pending_changes(pending, base):
            batch.merge(self.pending, adding=self.combine(df))
        else:
            batch.replace(
                self.pending,
                self.combine(df),
                **{_COMPACTED_BATCH_MARKER: base.note(_COMPACTED_BATCH_MARKER)},
            )

        changes_df = batch.warehouse.read(self.pending)
        if estimate_input_bytes(changes_df) >= self.settle_share * estimate_input_bytes(
            base.read()
        ):
            self._settle(batch, changes_df)

    def _settle(self, batch: MicroBatch, changes_df: DataFrame) -> None:
        keys_df = materialize_if_large(changes_df.select(self.key).distinct())
        merged_df = self.combine(
            changes_df.unionByName(batch.lookup(self.settled, keys_df))
        )
        batch.merge(
            self.settled,
            removing=keys_df,
            adding=merged_df,
            **{_COMPACTED_BATCH_MARKER: batch.number},
        )
