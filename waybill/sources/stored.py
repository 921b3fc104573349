"""Versioned Parquet tables with atomic overwrite, append and monthly partition overwrite.

Overwriting a Parquet folder in place exposes partial data to readers, and loses data if the job fails. Instead, every
write goes to a new folder and is committed by a small version file that lists the table's current folders::

    fact_shipment/write=5f0c.../month_key=202301/part-....parquet
    fact_shipment/_versions/0000000001.json

A failed job leaves only unreferenced folders. Nothing is deleted, so older versions stay readable. Concurrent writes
to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.times import Period
from waybill.operators.sizing import hot_key_ratio, is_sampled
from waybill.session import TIMESTAMP_ENCODING, overridden, run_concurrently
from waybill.sources.files import Folder
from waybill.sources.layout import (
    MONTH_KEY,
    NO_MONTH,
    cluster,
    with_partition_column,
    repartition_for_write,
    partition_month,
    sort_order,
)
from waybill.sources.tables import Table

log = logging.getLogger(__name__)

# Suffix of the folders written by compaction.
_COMPACTED_SUFFIX = "-compacted"
# Sentinel month value for the partition of rejected rows.
_REJECTED = 1

# Metadata keys that are invalidated when the data changes: the fingerprint of the inputs that the table was built or
# copied from, and its row count.
BUILT_FROM, COPY_OF, ROW_COUNT = _NOTES_ON_ROWS = ("built_from", "copy_of", "row_count")
# Metadata key for the high-water mark of each ID column.
HIGHEST_IDS = "highest_ids"
# Skew metric: the hot key ratio of the most frequent lookup key, summed over the writes where it reached the threshold.
KEY_HEAT, _NOTABLE_HEAT = "key_heat", 0.05

Audit = Callable[[DataFrame], None]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``notes`` holds metadata that is committed atomically with the data."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


def version_file(table: Table, version_number: int) -> str:
    """Return the path of a version file, relative to the warehouse."""
    return f"{table.name}/_versions/{version_number:010d}.json"


def month_of_folder(folder: str) -> int:
    """Parse the partition month (YYYYMM) from a data folder path."""
    _, _, month = folder.partition(f"/{MONTH_KEY}=")
    return int(month) if month else NO_MONTH


@lru_cache(maxsize=32)
def _open_folders(
    spark: SparkSession, path: str, schema: str, folders: tuple[str, ...]
) -> DataFrame:
    """Read the given data folders. They are immutable, so their file listings are cached per session."""
    read_schema = StructType.fromJson(json.loads(schema)).add(MONTH_KEY, "integer")
    reader = spark.read.schema(read_schema)
    if folders:
        reader.option("basePath", path)
    df = reader.parquet(*(f"{path}/{name}" for name in folders)).select(
        *read_schema.names
    )
    return (
        df
        if any(map(month_of_folder, folders))
        else df.withColumn(MONTH_KEY, F.lit(NO_MONTH))
    )


def clear_listing_cache() -> None:
    """Clear cached file listings so that jobs can detect externally added files."""
    _open_folders.cache_clear()


class StoredTable:
    """A versioned warehouse table, pinned to the version that this instance opened or last committed."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Folder,
        table: Table,
        version_number: int | None = None,
    ) -> None:
        self.spark = spark
        self.table = table
        self.path = f"{warehouse.path}/{table.name}"
        self._warehouse = warehouse
        if version_number is None:
            version_number = self._newest_number()
        self.version = (
            TableVersion(
                **json.loads(warehouse.read_text(version_file(table, version_number)))
            )
            if version_number
            else TableVersion()
        )

    def _newest_number(self) -> int:
        """Binary search for the latest version. Versions count up from 1, and streams commit too many to list."""

        def is_missing(version_number: int) -> bool:
            return not self._warehouse.has(version_file(self.table, version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self.version.number > 0

    @property
    def months(self) -> list[int]:
        """The table's partition months, as YYYYMM."""
        return sorted({month_of_folder(folder) for folder in self.version.folders})

    def months_in(self, period: Period) -> list[int]:
        """Return the partitions in :attr:`months` that overlap ``period``."""
        month_offsets = range(12 if self.table.by_year else 1)
        return [
            month
            for month in self.months
            if any(period.touches(month + offset) for offset in month_offsets)
        ]

    @property
    def stamp(self) -> str:
        """A fingerprint that changes with the data and is independent of the warehouse location."""
        return f"{self.table.name}@{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(self.version.folders)).hex}"

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest committed value of the metadata key ``name``."""
        return self.version.notes.get(name, default)

    def as_of(self, version_number: int) -> StoredTable:
        """Return the table as of an earlier version (time travel)."""
        return StoredTable(self.spark, self._warehouse, self.table, version_number)

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the partitions in ``months``, or the whole table. Other partitions are pruned before file listing."""
        return self.read_with_month(months).drop(MONTH_KEY)

    def read_with_month(self, months: Collection[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the partition column ``MONTH_KEY``."""
        if not self.exists and not self.table.fields:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        folders = [
            name
            for name in self.version.folders
            if months is None or month_of_folder(name) in months
        ]
        return self._read_folders(self.version.schema, folders)

    def read_unshared(self, other: StoredTable) -> DataFrame:
        """Read the folders that are in this version but not in ``other``. All remaining rows are in both versions."""
        folders = sorted(set(self.version.folders) - set(other.version.folders))
        return self._read_folders(self.version.schema, folders).drop(MONTH_KEY)

    def _read_folders(self, schema: dict, folders: list[str]) -> DataFrame:
        schema = schema or StructType.fromDDL(self.table.schema).jsonValue()
        return _open_folders(self.spark, self.path, json.dumps(schema), tuple(folders))

    def replace(
        self, df: DataFrame, audit: Audit | None = None, **notes: Any
    ) -> StoredTable:
        """Overwrite the table with ``df``."""
        return self.publish(df, dropping=self.months, audit=audit, **notes)

    def replace_with_valid(
        self, validated_df: DataFrame, quarantine: Audit, **notes: Any
    ) -> StoredTable:
        """Overwrite a month-partitioned table with the rows whose ``reasons`` is empty.

        Valid and rejected rows are written in a single pass. Rejected rows go to a separate, unreferenced folder and
        are passed to ``quarantine`` before the commit.
        """
        month = F.when(
            F.col("reasons") == "", partition_month(self.table, validated_df)
        ).otherwise(_REJECTED)
        new_folders = self._write(
            repartition_for_write(self.table, validated_df.withColumn(MONTH_KEY, month))
        )
        rejected_folders = [
            name for name in new_folders if month_of_folder(name) == _REJECTED
        ]
        schema = validated_df.drop("reasons").schema.toNullable().jsonValue()
        valid_folders = sorted(set(new_folders) - set(rejected_folders))
        _, notes_with_stats = run_concurrently(
            self.spark,
            lambda: quarantine(
                self._read_folders(
                    validated_df.schema.toNullable().jsonValue(), rejected_folders
                ).drop(MONTH_KEY)
            ),
            lambda: self._measured(notes, schema, valid_folders, is_whole=True),
        )
        return self._switch_to(schema, valid_folders, notes_with_stats)

    def publish(
        self,
        df: DataFrame | None = None,
        dropping: Collection[int] = (),
        audit: Audit | None = None,
        **notes: Any,
    ) -> StoredTable:
        """Atomically drop the month partitions in ``dropping``, append ``df`` and set the metadata in ``notes``.

        ``audit`` runs on the written rows before the commit. If it raises or nothing changes, no version is committed.
        """
        folders = [
            name
            for name in self.version.folders
            if month_of_folder(name) not in dropping
        ]
        if df is None:
            return self._switch_to(self.version.schema, folders, notes)

        if self.table.fields:
            df = df.to(StructType.fromDDL(self.table.schema))
        elif folders:
            df = df.to(StructType.fromJson(self.version.schema))
        schema = df.schema.toNullable().jsonValue()
        new_folders = self._write(
            repartition_for_write(self.table, with_partition_column(self.table, df))
        )
        if audit:
            audit(self._read_folders(schema, new_folders))
        notes = self._measured(notes, schema, new_folders, is_whole=not folders)
        # An unpartitioned write creates a folder even when the DataFrame is empty.
        if (
            self.table.month_of
            or not folders
            or not self._read_folders(schema, new_folders).isEmpty()
        ):
            folders += new_folders
        return self._switch_to(schema, folders, notes)

    def _measured(
        self,
        notes: dict[str, Any],
        schema: dict,
        new_folders: list[str],
        is_whole: bool,
    ) -> dict[str, Any]:
        """Return ``notes`` with statistics from the new folders' ID columns, so later jobs can avoid a full scan."""
        id_columns = self.table.id_columns
        if not id_columns:
            return notes
        folders_without_stats = [] if self.note(HIGHEST_IDS) else self.version.folders
        df = self._read_folders(schema, folders_without_stats + new_folders)
        sampled_key = F.when(
            is_sampled(self.spark), F.col((self.table.sort_by or id_columns)[0])
        ).alias("key")
        max_id_exprs = [F.max(name).alias(name) for name in id_columns]
        by_key = df.select(sampled_key, *id_columns).groupBy("key")
        key_stats_df = by_key.agg(
            F.count("*").alias("n"), F.count("key").alias("seen"), *max_id_exprs
        )
        row_count, max_skew, *max_ids = key_stats_df.agg(
            F.sum("n"), F.max(hot_key_ratio(self.spark, F.col("seen"))), *max_id_exprs
        ).first()

        previous_max_ids = notes.get(HIGHEST_IDS) or self.note(HIGHEST_IDS, {})
        previous_skew = 0 if is_whole else self.note(KEY_HEAT, 0)
        return {
            **notes,
            HIGHEST_IDS: {
                name: max(max_id or 0, previous_max_ids.get(name, 0))
                for name, max_id in zip(id_columns, max_ids)
            },
            KEY_HEAT: previous_skew
            + (max_skew if (max_skew or 0) >= _NOTABLE_HEAT else 0),
            **(
                {ROW_COUNT: row_count or 0}
                if is_whole and not folders_without_stats
                else {}
            ),
        }

    def _switch_to(
        self, schema: dict, folders: list[str], notes: dict[str, Any]
    ) -> StoredTable:
        stale_keys = () if folders == self.version.folders else _NOTES_ON_ROWS
        retained_notes = {
            name: value
            for name, value in self.version.notes.items()
            if name not in stale_keys
        }
        version = TableVersion(
            self.version.number + 1, schema, folders, {**retained_notes, **notes}
        )
        if self.exists and (version.folders, version.notes) == (
            self.version.folders,
            self.version.notes,
        ):
            return self
        self._warehouse.create_text(
            version_file(self.table, version.number),
            json.dumps(asdict(version), indent=1),
        )
        added = set(folders) - set(self.version.folders)
        removed = set(self.version.folders) - set(folders)
        log.info(
            "%s: version %d adds %d folders and retires %d",
            self.path,
            version.number,
            len(added),
            len(removed),
        )
        self.version = version
        return self

    def compact_months(self, max_folders: int) -> None:
        """Fully compact each month partition that spans more than ``max_folders`` folders."""
        self._compact(self.version.folders, max_folders)

    def compact_appends(self, max_folders: int) -> None:
        """Like :meth:`compact_months`, but skip compacted folders so that each row is rewritten at most once."""
        self._compact(
            [name for name in self.version.folders if _COMPACTED_SUFFIX not in name],
            max_folders,
        )

    def _compact(self, candidates: list[str], max_folders: int) -> None:
        folders_per_month = Counter(map(month_of_folder, candidates))
        if folders_to_compact := [
            name
            for name in candidates
            if folders_per_month[month_of_folder(name)] > max_folders
        ]:
            df = with_partition_column(
                self.table,
                self._read_folders(self.version.schema, folders_to_compact).drop(
                    MONTH_KEY
                ),
            )
            new_folders = self._write(cluster(self.table, df), _COMPACTED_SUFFIX)
            unchanged_folders = sorted(
                set(self.version.folders) - set(folders_to_compact)
            )
            self._switch_to(
                self.version.schema, unchanged_folders + new_folders, self.version.notes
            )

    def retired_folders(self, keep_versions: int) -> list[str]:
        """Return the paths of the data folders not referenced by the latest ``keep_versions`` versions."""
        retained_versions = range(
            max(self.version.number - keep_versions, 0) + 1, self.version.number + 1
        )
        referenced_folders = {
            folder
            for number in retained_versions
            for folder in self.as_of(number).version.folders
        }
        referenced_writes = {folder.partition("/")[0] for folder in referenced_folders}
        unreferenced_paths = []
        for write_folder in self._warehouse.names(f"{self.table.name}/write=*"):
            folders = (
                self._month_folders(write_folder)
                if write_folder in referenced_writes
                else [write_folder]
            )
            unreferenced_paths += [
                f"{self.path}/{folder}"
                for folder in folders
                if folder not in referenced_folders
            ]
        return unreferenced_paths

    def _month_folders(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{month}"
            for month in self._warehouse.names(
                f"{self.table.name}/{write_folder}/{MONTH_KEY}=*"
            )
        ]

    def _write(self, df: DataFrame, suffix: str = "") -> list[str]:
        """Write ``df`` to a new folder and return the folders to commit. Partitioned tables require ``MONTH_KEY``."""
        table = self.table
        folder = f"write={uuid.uuid4().hex}{suffix}"
        sort_columns = sort_order(table)
        if table.month_of:
            writer = df.sortWithinPartitions(
                MONTH_KEY, *sort_columns
            ).write.partitionBy(MONTH_KEY)
        else:
            writer = (
                df.sortWithinPartitions(*sort_columns) if sort_columns else df
            ).write
        if table.bloom_on:
            writer.option(f"parquet.bloom.filter.enabled#{table.bloom_on}", True)
            writer.option("parquet.bloom.filter.adaptive.enabled", True)
        with overridden(df.sparkSession, TIMESTAMP_ENCODING, "TIMESTAMP_MICROS"):
            writer.parquet(f"{self.path}/{folder}")
        return self._month_folders(folder) if table.month_of else [folder]
