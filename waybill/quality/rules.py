"""Validation rules for every table. Parquet does not enforce them, so loads and audits share these definitions.

A rule set maps each rule name to the condition that a valid row meets. As in SQL, a null condition is not a violation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.logic import all_of
from waybill.sources.tables import (
    CARRIERS,
    CUSTOMERS,
    DATES,
    FACILITIES,
    SCANS,
    SERVICES,
    SHIPMENTS,
    Table,
)

# Allowed values for each enumerated column.
STATUSES = ("in_transit", "delivered", "delayed", "lost", "returned")
SCAN_TYPES = (
    "accepted",
    "departed",
    "arrived",
    "out_for_delivery",
    "delivered",
    "exception",
)
SEGMENTS = ("enterprise", "mid_market", "sme", "marketplace")
TRANSPORT_MODES = ("road", "air", "rail", "sea")
FACILITY_TYPES = ("sort_center", "delivery_station", "hub", "depot")

# Each table's primary key, then its business key.
UNIQUE_KEYS = {
    DATES: (["date_key"], ["full_date"]),
    CARRIERS: (["carrier_key"], ["carrier_code"]),
    FACILITIES: (["facility_key"], ["facility_code"]),
    SERVICES: (["service_key"], ["service_code"]),
    CUSTOMERS: (["customer_key"], ["customer_code"]),
    SHIPMENTS: (["shipment_id", "shipped_at"], ["tracking_number"]),
    SCANS: (["scan_id", "scanned_at"], ["shipment_id", "scan_sequence"]),
}

OPTIONAL_COLUMNS = ("delivered_at", "remark")
COLUMN_DEFAULTS = {"is_active": True}

Rules = Mapping[str, Column]


class DataQualityError(Exception):
    """Raised when rows violate a rule that the caller chose to enforce."""


def reasons(rules: Rules) -> Column:
    """Return the comma-separated names of the violated rules in order, or an empty string for a valid row."""
    return F.concat_ws(
        ",", *(F.when(~is_valid, name) for name, is_valid in rules.items())
    )


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls in the columns that have a default value."""
    return df.fillna(
        {name: value for name, value in COLUMN_DEFAULTS.items() if name in df.columns}
    )


def required_columns(table: Table) -> list[str]:
    """Return the columns that must not be null."""
    return [name for name in table.columns if name not in OPTIONAL_COLUMNS]


def is_complete(table: Table) -> Column:
    """Return whether all required columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in required_columns(table))


def is_country_code(column: str) -> Column:
    """Return whether a string is exactly two characters long."""
    return F.length(column) == 2


def shipment_rules() -> Rules:
    """Return the range, domain and cross-column rules for shipments."""
    return {
        "weight_positive": F.col("weight_grams") > 0,
        "value_not_negative": F.col("declared_value") >= 0,
        "cost_not_negative": F.col("shipping_cost") >= 0,
        "zones_positive": F.col("zone_count") > 0,
        "status_known": F.col("status").isin(*STATUSES),
        "delivered_after_shipped": F.col("delivered_at") >= F.col("shipped_at"),
    }


def scan_rules() -> Rules:
    """Return the range and domain rules for scans."""
    return {
        "sequence_positive": F.col("scan_sequence") > 0,
        "scan_type_known": F.col("scan_type").isin(*SCAN_TYPES),
    }


def dimension_rules() -> dict[Table, Rules]:
    """Return the range and domain rules for each dimension."""
    return {
        DATES: {
            "quarter_in_range": F.col("quarter").between(1, 4),
            "month_in_range": F.col("month").between(1, 12),
            "day_of_month_in_range": F.col("day_of_month").between(1, 31),
            "day_of_week_in_range": F.col("day_of_week").between(0, 6),
        },
        CARRIERS: {
            "transport_mode_known": F.col("transport_mode").isin(*TRANSPORT_MODES)
        },
        FACILITIES: {
            "facility_type_known": F.col("facility_type").isin(*FACILITY_TYPES),
            "capacity_positive": F.col("capacity_per_day") > 0,
            "country_code_fits": is_country_code("country_code"),
        },
        SERVICES: {"sla_positive": F.col("sla_hours") > 0},
        CUSTOMERS: {
            "segment_known": F.col("segment").isin(*SEGMENTS),
            "country_code_fits": is_country_code("country_code"),
        },
    }
