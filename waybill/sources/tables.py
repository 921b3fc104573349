"""Schemas and storage layouts for the star schema tables and their source feeds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its columns as ``"name type"`` and its storage layout.

    If no columns are declared, the schema is inferred from the data written. ``month_of`` names the time column whose
    UTC month partitions the table; small tables set ``by_year`` to store each year in its January partition.
    ``sort_by`` orders the rows in each file so that lookups can skip row groups and pages; a leading minus means
    descending. ``bloom_on`` adds a Bloom filter for lookups on a column outside that sort order. Values of
    ``id_columns`` are never reused.
    """

    name: str
    fields: tuple[str, ...] = ()
    month_of: str | None = None
    by_year: bool = False
    sort_by: tuple[str, ...] = ()
    bloom_on: str | None = None
    id_columns: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(self.fields)

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return [field.split()[0] for field in self.fields]

    @property
    def row_id(self) -> str:
        """The primary key of a dimension, fact or feed, which is its first column."""
        return self.columns[0]

    @property
    def quarantine(self) -> Table:
        """The quarantine table that holds this table's rejected rows and their ``reasons``."""
        return Table(f"{self.name}_quarantine", id_columns=self.id_columns)


DATES = Table(
    "dim_date",
    (
        "date_key bigint",
        "full_date date",
        "year smallint",
        "quarter smallint",
        "month smallint",
        "month_name string",
        "day_of_month smallint",
        "day_of_week smallint",
        "day_name string",
        "week_of_year smallint",
        "is_weekend boolean",
        "is_peak_season boolean",
    ),
)
CARRIERS = Table(
    "dim_carrier",
    (
        "carrier_key bigint",
        "carrier_code string",
        "carrier_name string",
        "transport_mode string",
        "is_active boolean",
    ),
)
FACILITIES = Table(
    "dim_facility",
    (
        "facility_key bigint",
        "facility_code string",
        "facility_name string",
        "facility_type string",
        "city string",
        "region string",
        "country_code string",
        "capacity_per_day int",
    ),
)
SERVICES = Table(
    "dim_service_level",
    (
        "service_key bigint",
        "service_code string",
        "service_name string",
        "sla_hours int",
        "is_express boolean",
    ),
)
CUSTOMERS = Table(
    "dim_customer",
    (
        "customer_key bigint",
        "customer_code string",
        "customer_name string",
        "segment string",
        "country_code string",
        "onboarded_date date",
    ),
)
SHIPMENTS = Table(
    "fact_shipment",
    (
        "shipment_id bigint",
        "tracking_number string",
        "shipped_at timestamp",
        "delivered_at timestamp",
        "date_key bigint",
        "carrier_key bigint",
        "origin_facility_key bigint",
        "dest_facility_key bigint",
        "service_key bigint",
        "customer_key bigint",
        "weight_grams int",
        "declared_value decimal(12,2)",
        "shipping_cost decimal(10,2)",
        "zone_count smallint",
        "status string",
    ),
    month_of="shipped_at",
    sort_by=("customer_key", "-shipped_at"),
    bloom_on="tracking_number",
    id_columns=("shipment_id", "customer_key"),
)
SCANS = Table(
    "fact_scan_event",
    (
        "scan_id bigint",
        "shipment_id bigint",
        "scanned_at timestamp",
        "facility_key bigint",
        "scan_type string",
        "scan_sequence smallint",
    ),
    month_of="scanned_at",
    sort_by=("shipment_id", "scan_sequence"),
    id_columns=("scan_id", "shipment_id"),
)

LANDED_SHIPMENTS = Table(
    "landed_shipments",
    (
        "record_id bigint",
        "landed_at timestamp",
        "changed_at timestamp",
        "tracking_number string",
        "shipped_at timestamp",
        "delivered_at timestamp",
        "carrier_code string",
        "origin_code string",
        "dest_code string",
        "service_code string",
        "customer_code string",
        "weight_grams int",
        "declared_value decimal(12,2)",
        "shipping_cost decimal(10,2)",
        "zone_count smallint",
        "status string",
        "remark string",
    ),
    month_of="landed_at",
    sort_by=("record_id",),
)
LANDED_SCANS = Table(
    "landed_scans", ("message_id bigint", "received_at timestamp", "payload string")
)
LANDED_CUSTOMERS = Table(
    "landed_customers",
    (
        "change_id bigint",
        "changed_at timestamp",
        "customer_code string",
        "customer_name string",
        "segment string",
        "country_code string",
        "onboarded_date string",
    ),
)
SLA_CHANGES = Table(
    "sla_changes",
    (
        "change_id bigint",
        "service_code string",
        "effective_at timestamp",
        "sla_hours int",
    ),
)
TRACKING_REQUESTS = Table(
    "tracking_requests",
    (
        "request_id bigint",
        "requested_at timestamp",
        "typed_number string",
        "channel string",
    ),
)

DIMENSIONS = (DATES, CARRIERS, FACILITIES, SERVICES, CUSTOMERS)
FACTS = (SHIPMENTS, SCANS)
FEEDS = (
    LANDED_SHIPMENTS,
    LANDED_SCANS,
    LANDED_CUSTOMERS,
    SLA_CHANGES,
    TRACKING_REQUESTS,
)

# Maps each foreign key in the fact tables to the dimension it references.
DIMENSION_BY_FOREIGN_KEY = {
    "customer_key": CUSTOMERS,
    "date_key": DATES,
    "carrier_key": CARRIERS,
    "origin_facility_key": FACILITIES,
    "dest_facility_key": FACILITIES,
    "service_key": SERVICES,
    "facility_key": FACILITIES,
}


def foreign_keys(fact: Table) -> list[str]:
    """Return the columns of a fact table that reference dimensions."""
    return [key for key in DIMENSION_BY_FOREIGN_KEY if key in fact.columns]
