"""Formatting helpers for human-readable codes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.exact import rounded_div

SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")


def padded_code(prefix: str, number: Column, width: int) -> Column:
    """Return ``prefix`` followed by ``number`` zero-padded to ``width``. Longer numbers are not truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def format_size(size_bytes: Column) -> Column:
    """Format a byte count as a rounded integer in the largest 1024-based unit in which the size is at least 10."""
    formatted = F.format_string(f"%d {SIZE_UNITS[0]}", size_bytes)
    for power, unit in enumerate(SIZE_UNITS[1:], start=1):
        formatted_in_unit = F.format_string(
            f"%d {unit}", rounded_div(size_bytes, F.lit(1024**power))
        )
        formatted = F.when(
            size_bytes >= 10 * 1024**power, formatted_in_unit
        ).otherwise(formatted)
    return formatted
