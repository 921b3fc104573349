"""Business rules for transit time, SLA breaches, open shipments and tracking number normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.times import MICROS_PER_HOUR, add_micros, micros_between


def transit_micros() -> Column:
    """Return the microseconds from ``shipped_at`` to ``delivered_at``, or null if undelivered."""
    return micros_between("shipped_at", "delivered_at")


def sla_micros(sla_hours_col: str = "sla_hours") -> Column:
    """Return the SLA transit time in microseconds."""
    return F.col(sla_hours_col) * F.lit(MICROS_PER_HOUR)


def due_at() -> Column:
    """Return the latest delivery timestamp that still meets the SLA."""
    return add_micros("shipped_at", sla_micros())


def is_sla_breached(sla_hours_col: str = "sla_hours") -> Column:
    """Return whether the transit time strictly exceeds the SLA, or null if undelivered."""
    return transit_micros() > sla_micros(sla_hours_col)


def is_open_shipment() -> Column:
    """Return whether a shipment is in transit or delayed and has no delivery timestamp."""
    return (
        F.col("status").isin("in_transit", "delayed") & F.col("delivered_at").isNull()
    )


def normalize_tracking_number(tracking_number: Column | str) -> Column:
    """Trim spaces from a user-entered tracking number and uppercase its ASCII letters.

    ``upper`` is avoided because it also maps some non-ASCII letters to ASCII, which would cause false matches.
    """
    return F.translate(
        F.trim(tracking_number), string.ascii_lowercase, string.ascii_uppercase
    )
