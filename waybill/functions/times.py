"""Date, timestamp and duration helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.exact import floor_div

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_utc_timestamp(iso_string: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime. Input without a time zone is treated as UTC."""
    parsed = datetime.fromisoformat(iso_string)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def timestamp_literal(iso_string: str) -> Column:
    """Return a timestamp literal for an ISO date or timestamp string."""
    return F.lit(parse_utc_timestamp(iso_string))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def month_key(date: Column | str) -> Column:
    """Convert a date to a YYYYMM integer key."""
    return F.year(date) * 100 + F.month(date)


def month_start(key: Column) -> Column:
    """Return the first day of the month for a YYYYMM key."""
    return F.make_date(floor_div(key, 100), F.pmod(key, F.lit(100)), F.lit(1))


def date_key(date: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return month_key(date).cast("bigint") * 100 + F.dayofmonth(date)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp for midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(date) * F.lit(MICROS_PER_DAY))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as ``YYYY-MM-DD HH:MM:SS.ffffff``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.date_format(
        F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch),
        "yyyy-MM-dd HH:mm:ss.SSSSSS",
    )


@dataclass(frozen=True)
class Period:
    """A half-open time range ``[start, end)`` given as ISO strings. A missing bound leaves that side unbounded."""

    start: str | None = None
    end: str | None = None

    @classmethod
    def of_year(cls, year: int) -> Period:
        """Return the period covering one UTC calendar year."""
        return cls(f"{year:04d}-01-01", f"{year + 1:04d}-01-01")

    def contains(self, timestamp: Column) -> Column:
        """Return whether a timestamp falls within the period. Supports Parquet predicate pushdown."""
        predicate = F.lit(True)
        if self.start:
            predicate &= timestamp >= timestamp_literal(self.start)
        if self.end:
            predicate &= timestamp < timestamp_literal(self.end)
        return predicate

    def touches_day(self, date_key: Column) -> Column:
        """Return whether a YYYYMMDD key is between the bounds' UTC dates, inclusive. Supports Parquet pushdown."""
        predicate = F.lit(True)
        if self.start:
            predicate &= date_key >= int(f"{parse_utc_timestamp(self.start):%Y%m%d}")
        if self.end:
            predicate &= date_key <= int(f"{parse_utc_timestamp(self.end):%Y%m%d}")
        return predicate

    def touches(self, month: int) -> bool:
        """Return whether the period overlaps the UTC month given as a YYYYMM key."""
        min_ts = parse_utc_timestamp(self.start) if self.start else None
        max_ts = (
            parse_utc_timestamp(self.end) - timedelta(microseconds=1)
            if self.end
            else None
        )
        is_before_start = min_ts is not None and divmod(month, 100) < (
            min_ts.year,
            min_ts.month,
        )
        is_after_end = max_ts is not None and divmod(month, 100) > (
            max_ts.year,
            max_ts.month,
        )
        return not (is_before_start or is_after_end)


ALL_TIME = Period()
