"""The warehouse: a folder of tables that every job reads from and writes to."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import coalesce_zero
from waybill.functions.times import ALL_TIME, Period
from waybill.operators.joins import join_lookup, join_sparse, prefilter_for_join
from waybill.operators.sizing import NO_HOT_KEYS, HotKeys, find_hot_keys, is_small
from waybill.session import run_concurrently, scratch_folder
from waybill.sources.files import Folder
from waybill.sources.layout import MONTH_KEY, partition_month, partition_timestamp
from waybill.sources.stored import (
    BUILT_FROM,
    COPY_OF,
    HIGHEST_IDS,
    KEY_HEAT,
    StoredTable,
    version_file,
)
from waybill.sources.tables import DIMENSION_BY_FOREIGN_KEY, SCANS, Table

# Metadata flag for a table with merged rows that are not in its source.
_HAS_MERGED_ROWS = "has_merged_rows"


class Warehouse:
    """A folder of tables, each either a versioned table or plain Parquet named ``<table>.parquet``.

    Reads fall back to ``source`` for tables missing from the folder. This lets a job use its input as the initial
    state and write only the tables it changes, without modifying the input.
    """

    def __init__(
        self, spark: SparkSession, folder: str, source: Warehouse | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.source = source

    @classmethod
    def for_job(cls, spark: SparkSession, source: str, target: str | None) -> Warehouse:
        """Open the warehouse in ``target``, backed by ``source``. Without a target, the job writes to scratch space."""
        return cls(spark, target or scratch_folder(spark), cls(spark, source))

    @classmethod
    def arranged(
        cls, spark: SparkSession, source: str, target: str | None, *tables: Table
    ) -> Warehouse:
        """Return a warehouse with ``tables`` in their storage layout, copying them to ``target`` if necessary.

        A copy is refreshed when the source changes, unless a load has since modified the copy.
        """
        warehouse = cls(spark, source)
        if not all(warehouse.stored(table).exists for table in tables):
            warehouse = cls.for_job(spark, source, target)
            run_concurrently(
                spark, *(partial(warehouse._follow_source, table) for table in tables)
            )
        return warehouse

    def _follow_source(self, table: Table) -> None:
        stored = self.stored(table)
        if stored.exists and not (stored.note(COPY_OF) and self.source.has(table)):
            return
        if stored.note(COPY_OF) != (fingerprint := self.source.stamp(table)):
            stored.replace(self.source.read(table), **{COPY_OF: fingerprint})

    def stored(self, table: Table) -> StoredTable:
        """Open the current version of ``table`` in this warehouse. The table does not have to exist yet."""
        return StoredTable(self.spark, self.folder, table)

    def stored_tables(self) -> list[StoredTable]:
        """Open every committed table in this warehouse for reading."""
        return [
            stored
            for name in self.folder.names("*")
            if (stored := self.stored(Table(name))).exists
        ]

    def _defers(self, table: Table) -> bool:
        return self.source is not None and not self.folder.has(f"{table.name}.parquet")

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in this warehouse or its source."""
        if self.folder.has(version_file(table, 1)):
            return True
        return (
            self.source.has(table)
            if self._defers(table)
            else self.folder.has(f"{table.name}.parquet")
        )

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Read the rows of ``table`` within ``period``, with partition pruning for versioned tables."""
        stored = self.stored(table)
        if stored.exists:
            df = stored.read(stored.months_in(period))
        elif self._defers(table):
            return self.source.read(table, period)
        else:
            df = self.spark.read.schema(table.schema).parquet(
                f"{self.folder.path}/{table.name}.parquet"
            )
        return (
            df
            if period == ALL_TIME
            else df.filter(period.contains(partition_timestamp(table, df)))
        )

    def read_near(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, scanning only the key columns to prune partitions."""
        stored = self.stored(table)
        return (
            stored.read(_find_months_with_keys(stored, keys_df))
            if stored.exists
            else self.read(table)
        )

    def stamp(self, *tables: Table) -> str:
        """Return a fingerprint that changes whenever any of the tables changes."""
        return " ".join(self._stamp(table) for table in tables)

    def _stamp(self, table: Table) -> str:
        stored = self.stored(table)
        if stored.exists:
            return stored.stamp
        return (
            self.source.stamp(table)
            if self._defers(table)
            else self.folder.stamp(f"{table.name}.parquet")
        )

    def highest_id(self, column: str, *facts: Table) -> int:
        """Return the high-water mark of an ID column across ``facts``, including rejected, deleted and expired rows.

        Versioned tables keep this value in their metadata, so only plain Parquet is scanned.
        """
        tables = [
            table
            for fact in facts
            for table in (fact, fact.quarantine)
            if self.has(table)
        ]
        return max((self._highest_ids(table)[column] for table in tables), default=0)

    def _highest_ids(self, table: Table) -> dict[str, int]:
        stored = self.stored(table)
        if not stored.exists and self._defers(table):
            return self.source._highest_ids(table)
        max_id_exprs = (
            coalesce_zero(F.max(name)).alias(name) for name in table.id_columns
        )
        return (
            stored.note(HIGHEST_IDS)
            or self.read(table).agg(*max_id_exprs).first().asDict()
        )

    def hot_parcels(self, scans_df: DataFrame) -> HotKeys:
        """Find hot ``shipment_id`` keys in ``scans_df``. Skip sampling if the scan table's statistics show no skew."""
        return (
            NO_HOT_KEYS
            if self.stored(SCANS).note(KEY_HEAT, 1) < 1
            else find_hot_keys(scans_df, "shipment_id")
        )

    def join(
        self,
        df: DataFrame,
        foreign_key: str,
        *columns: str,
        how: str = "inner",
        hot: HotKeys | None = None,
        **aliases: Column | str,
    ) -> DataFrame:
        """Join columns from the dimension that ``foreign_key`` references. An inner join drops unmatched rows."""
        dimension = DIMENSION_BY_FOREIGN_KEY[foreign_key]
        projection = {foreign_key: dimension.row_id, **aliases}
        aliased_columns = [
            (F.col(value) if isinstance(value, str) else value).alias(name)
            for name, value in projection.items()
        ]
        return join_lookup(
            df,
            self.read(dimension).select(*aliased_columns, *columns),
            foreign_key,
            how,
            hot,
        )

    def build(
        self, table: Table, fingerprint: str, compute: Callable[[], DataFrame]
    ) -> StoredTable:
        """Overwrite ``table`` with ``compute()``, unless it was already built with the same input ``fingerprint``."""
        stored = self.stored(table)
        return (
            stored
            if stored.note(BUILT_FROM) == fingerprint
            else stored.replace(compute(), **{BUILT_FROM: fingerprint})
        )

    def require_rebuildable(self, *tables: Table) -> None:
        """Raise if rebuilding any of the tables would lose rows merged in by loads or corrections."""
        for stored in map(self.stored, tables):
            if stored.note(_HAS_MERGED_ROWS) and not stored.note(BUILT_FROM):
                raise FileExistsError(
                    f"{stored.path} holds rows that a rebuild would lose. Build into a new folder."
                )

    def is_built_from(self, table: Table, *inputs: Table) -> bool:
        """Return whether :meth:`build` produced ``table`` from the current state of ``inputs``."""
        stored = self.stored(table)
        return stored.exists and stored.note(BUILT_FROM) == self.stamp(*inputs)

    def adopt(self, *tables: Table) -> list[StoredTable]:
        """Import each table as a versioned table in its declared layout, unless it is already versioned here."""
        return run_concurrently(
            self.spark, *(partial(self._adopt, table) for table in tables)
        )

    def _adopt(self, table: Table) -> StoredTable:
        stored = self.stored(table)
        return stored if stored.exists else self._import(stored, self.read(table))

    def _import(self, stored: StoredTable, df: DataFrame, **notes: Any) -> StoredTable:
        """Commit a table's first version, preserving its ID high-water marks even if ``df`` lacks those IDs."""
        if stored.table.id_columns:
            notes[HIGHEST_IDS] = self._highest_ids(stored.table)
        return stored.publish(df, **notes)

    def merge(
        self,
        table: Table,
        removing: DataFrame | None = None,
        adding: DataFrame | None = None,
        **notes: Any,
    ) -> StoredTable:
        """Atomically delete the rows whose key is in ``removing`` and insert the rows in ``adding``.

        ``removing`` holds the key columns and must be deduplicated. Only partitions with deletes are rewritten. They
        are found by scanning the table, unless ``removing`` lists them in an extra ``MONTH_KEY`` column. A table with
        no version here yet is initialized from :meth:`read` if it exists, and otherwise starts empty.
        """
        stored = self.stored(table)
        if adding is not None:
            notes[_HAS_MERGED_ROWS] = True
        if not stored.exists and self.has(table):
            return self._import(
                stored, _merge_rows(self.read(table), removing, adding), **notes
            )
        if (
            stored.exists
            and removing is not None
            and (months := _find_months_with_keys(stored, removing))
        ):
            return stored.publish(
                _merge_rows(stored.read(months), removing, adding),
                dropping=months,
                **notes,
            )
        return (
            stored.publish(adding, **notes) if adding is not None or notes else stored
        )

    def append_missing(
        self, table: Table, df: DataFrame, *keys: str, **notes: Any
    ) -> StoredTable:
        """Idempotently append the rows of ``df`` whose ``keys`` are not already in the versioned table.

        The keys must be unique within ``df``. The first key column is used to prefilter the table. If the keys include
        the time column used for partitioning, only the partitions present in ``df`` are read.
        """
        stored = self.stored(table)
        if stored.exists:
            months = (
                _collect_distinct_months(df, partition_month(table, df))
                if table.month_of in keys
                else None
            )
            existing_keys_df = prefilter_for_join(
                stored.read(months).select(*keys), df, keys[0]
            )
            df = df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)
        return stored.publish(df, **notes)


def _merge_rows(
    df: DataFrame, removing: DataFrame | None, adding: DataFrame | None
) -> DataFrame:
    if removing is not None:
        keys_df = removing.drop(MONTH_KEY)
        df = join_sparse(df, keys_df, keys_df.columns, "left_anti").select(*df.columns)
    return df if adding is None else df.unionByName(adding)


def _collect_distinct_months(df: DataFrame, month: Column) -> list[int]:
    return [value for (value,) in df.select(month).distinct().collect()]


def _find_months_with_keys(stored: StoredTable, keys_df: DataFrame) -> list[int]:
    if MONTH_KEY in keys_df.columns:
        return _collect_distinct_months(keys_df, F.col(MONTH_KEY))
    key_months_df = prefilter_for_join(
        stored.read_with_month().select(*keys_df.columns, MONTH_KEY),
        keys_df,
        keys_df.columns[0],
    )
    # A semi join with few keys needs no shuffle. With many, deduplicate to one row per key and month first.
    candidates_df = key_months_df if is_small(keys_df) else key_months_df.distinct()
    return _collect_distinct_months(
        join_lookup(candidates_df, keys_df, keys_df.columns, "left_semi", NO_HOT_KEYS),
        F.col(MONTH_KEY),
    )
