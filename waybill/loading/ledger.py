"""Which version of each parcel and merchant has been applied.

The fact and the dimension do not say when the source made the version that they hold, and an older one can land many
nights after a newer one. With this ledger, the outcome does not depend on how a feed is split into nights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import prefilter_for_join
from waybill.operators.picking import get_latest_records
from waybill.sources.tables import Table
from waybill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ChangeLedger:
    """The applied versions of a ``feed``, whose rows are versions of a ``key`` in order of ``changed_at`` and id."""

    feed: Table
    key: str

    @property
    def table(self) -> Table:
        """The table that holds the ledger. Each load adds at most one row per key."""
        return Table(f"{self.feed.name}_applied")

    @property
    def _order(self) -> list[str]:
        return ["changed_at", self.feed.row_id]

    def winners(self, versions: DataFrame, warehouse: Warehouse) -> DataFrame:
        """The newest of ``versions`` for each key, unless it or a newer one has been recorded.

        A version is thus applied once. Reading it again does not undo a correction, or bring back an expired parcel.
        """
        newest = get_latest_records(versions, [self.key], self._order)
        recorded = warehouse.stored(self.table)
        if not recorded.exists:
            return newest
        # Nights whose changes are all older than tonight's oldest are skipped by their files' statistics.
        recent = recorded.read().filter(
            F.col("changed_at") >= versions.agg(F.min("changed_at")).scalar()
        )
        version = F.struct(*self._order)
        rivals = prefilter_for_join(recent, versions, self.key).select(
            F.col(self.key).alias("_key"), version.alias("_version")
        )
        return newest.join(
            rivals,
            (F.col(self.key) == F.col("_key")) & (version <= F.col("_version")),
            "left_anti",
        )

    def record(self, winners: DataFrame, warehouse: Warehouse) -> None:
        """Enter the versions that a load has applied. After a stop before this, applying them again changes nothing."""
        entries = winners.select(self.key, *self._order)
        warehouse.append_missing(self.table, entries, self.feed.row_id)
