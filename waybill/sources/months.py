"""The allowed month partitions of each fact table. There is no default partition: out-of-range rows are rejected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import Period, month_key, parse_utc_timestamp
from waybill.sources.layout import MONTH_KEY
from waybill.sources.tables import SCANS, SHIPMENTS, Table

FIRST_MONTH = "2023-01-01"
SHIPMENT_MONTH_COUNT = 36
# A parcel shipped in the last declared month is still being scanned weeks later.
TRAILING_SCAN_MONTHS = 3


@dataclass(frozen=True)
class MonthRange:
    """A range of ``count`` consecutive UTC months for a fact table, starting with the month containing ``first``."""

    table: Table
    first: str
    count: int

    def _start(self, offset: int) -> str:
        first_timestamp = parse_utc_timestamp(self.first)
        year, month = divmod(
            first_timestamp.year * 12 + first_timestamp.month - 1 + offset, 12
        )
        return f"{year:04d}-{month + 1:02d}-01"

    def accepts_row(self) -> Column:
        """Return whether the row's timestamp is within the range, or null if the timestamp is null."""
        return Period(self._start(0), self._start(self.count)).contains(
            F.col(self.table.month_of)
        )

    def partition_name(self, day: Column) -> Column:
        """Return the partition name for ``day``, whether or not that partition exists."""
        return F.concat(F.lit(f"{self.table.name}_"), F.date_format(day, "yyyy_MM"))

    def partitions(self, spark: SparkSession) -> DataFrame:
        """Return one row per month: ``MONTH_KEY``, ``partition_name``, ``month_start`` and exclusive ``month_end``."""
        start = F.add_months(
            F.lit(self._start(0)).cast("date"), F.col("id").cast("int")
        )
        return spark.range(0, self.count, numPartitions=1).select(
            month_key(start).alias(MONTH_KEY),
            self.partition_name(start).alias("partition_name"),
            start.alias("month_start"),
            F.add_months(start, 1).alias("month_end"),
        )


def shipment_months(
    first_month: str = FIRST_MONTH, month_count: int = SHIPMENT_MONTH_COUNT
) -> MonthRange:
    """Return the month range of the shipment fact table."""
    return MonthRange(SHIPMENTS, first_month, month_count)


def scan_months(
    first_month: str = FIRST_MONTH, month_count: int = SHIPMENT_MONTH_COUNT
) -> MonthRange:
    """Return the month range of the scan fact table: ``month_count`` shipment months plus the trailing scan months."""
    return MonthRange(SCANS, first_month, month_count + TRAILING_SCAN_MONTHS)
