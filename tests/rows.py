"""Builders for small test tables. All values are synthetic; each test specifies only the columns it depends on."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waybill.sources import tables
from waybill.sources.tables import Table

INPUT_TABLES = (*tables.DIMENSIONS, *tables.FACTS, *tables.FEEDS)

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}

DAY = "2025-03-10"

TimestampLike = str | datetime


def utc_datetime(timestamp: TimestampLike, **offset: float) -> datetime:
    """Return a UTC datetime from an ISO string or datetime, offset by ``timedelta`` keyword arguments."""
    start = (
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        if isinstance(timestamp, str)
        else timestamp
    )
    return start + timedelta(**offset)


def make_date_row(day: date) -> dict:
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "full_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": f"{day:%B}".ljust(9),
        "day_of_month": day.day,
        "day_of_week": day.isoweekday() % 7,
        "day_name": f"{day:%A}".ljust(9),
        "week_of_year": day.isocalendar().week,
        "is_weekend": day.isoweekday() > 5,
        "is_peak_season": day.month > 10,
    }


def make_carrier(key: int, **overrides) -> dict:
    defaults = {
        "carrier_code": f"C{key}",
        "carrier_name": f"Carrier {key}",
        "transport_mode": "road",
        "is_active": True,
    }
    return {"carrier_key": key, **defaults, **overrides}


def make_facility(key: int, **overrides) -> dict:
    defaults = {
        "facility_code": f"F{key}",
        "facility_name": f"Site {key}",
        "facility_type": "hub",
        "city": "Testville",
        "region": "North" if key <= 3 else "South",
        "country_code": "XA",
        "capacity_per_day": 10,
    }
    return {"facility_key": key, **defaults, **overrides}


def make_service(key: int, sla_hours: int) -> dict:
    names = {"service_code": f"S{key}", "service_name": f"Service {key}"}
    return {
        "service_key": key,
        **names,
        "sla_hours": sla_hours,
        "is_express": sla_hours <= 24,
    }


def make_customer(key: int, **overrides) -> dict:
    defaults = {
        "customer_code": f"M{key}",
        "customer_name": f"Merchant {key}",
        "segment": "sme",
        "country_code": "XA",
    }
    return {
        "customer_key": key,
        **defaults,
        "onboarded_date": date(2022, 1, 1),
        **overrides,
    }


def _shipment_defaults(ship_time: TimestampLike, hours: float | None) -> dict:
    return {
        "shipped_at": utc_datetime(ship_time),
        "delivered_at": None if hours is None else utc_datetime(ship_time, hours=hours),
        "weight_grams": 1000,
        "declared_value": 50,
        "shipping_cost": 10,
        "zone_count": 1,
        "status": "in_transit" if hours is None else "delivered",
    }


def make_shipment(
    number: int, ship_time: TimestampLike = DAY, hours: float | None = 10, **overrides
) -> dict:
    """Build a valid shipment with tracking number ``T<number>``, delivered after ``hours`` (in transit if None)."""
    foreign_keys = {
        "carrier_key": 1,
        "origin_facility_key": 1,
        "dest_facility_key": 2,
        "service_key": 1,
        "customer_key": 1,
    }
    identifiers = {
        "shipment_id": number,
        "tracking_number": f"T{number}",
        "date_key": int(f"{utc_datetime(ship_time):%Y%m%d}"),
    }
    return {
        **identifiers,
        **foreign_keys,
        **_shipment_defaults(ship_time, hours),
        **overrides,
    }


def record(
    record_id: int,
    tracking_no: str | None,
    ship_time: TimestampLike = DAY,
    hours: float | None = 10,
    **overrides,
) -> dict:
    """Build a valid landed shipment record. Its content matches :func:`make_shipment` given equivalent arguments."""
    codes = {
        "carrier_code": "C1",
        "origin_code": "F1",
        "dest_code": "F2",
        "service_code": "S1",
        "customer_code": "M1",
    }
    metadata = {
        "record_id": record_id,
        "landed_at": utc_datetime("2025-12-15"),
        "changed_at": utc_datetime("2025-12-14"),
        "remark": None,
    }
    return {
        **metadata,
        "tracking_number": tracking_no,
        **codes,
        **_shipment_defaults(ship_time, hours),
        **overrides,
    }


def make_scan(
    scan_id: int,
    parcel: int,
    sequence: int,
    when: TimestampLike = DAY,
    scan_type: str = "arrived",
    facility_key: int = 1,
) -> dict:
    event = {
        "scanned_at": utc_datetime(when),
        "facility_key": facility_key,
        "scan_type": scan_type,
    }
    return {
        "scan_id": scan_id,
        "shipment_id": parcel,
        "scan_sequence": sequence,
        **event,
    }


def make_journey_scans(
    parcel: int,
    facility_keys: list[int],
    start: TimestampLike = DAY,
    hours_apart: float = 1,
) -> list[dict]:
    """Build the scans for a parcel accepted at the first of ``facility_keys`` and delivered at the last."""
    scan_types = ["accepted", *["arrived"] * (len(facility_keys) - 2), "delivered"]
    return [
        make_scan(
            parcel * 1000 + step,
            parcel,
            step + 1,
            utc_datetime(start, hours=step * hours_apart),
            scan_type,
            facility_key,
        )
        for step, (scan_type, facility_key) in enumerate(zip(scan_types, facility_keys))
    ]


def payload(**overrides) -> str:
    defaults = {
        "tracking_number": "T1",
        "scanned_at": f"{DAY}T12:00:00Z",
        "facility_code": "F1",
        "scan_type": "arrived",
    }
    return json.dumps({**defaults, "scan_sequence": 1, **overrides})


def make_message(
    message_id: int, raw_payload: str | None, received: TimestampLike = f"{DAY}T13:00"
) -> dict:
    return {
        "message_id": message_id,
        "received_at": utc_datetime(received),
        "payload": raw_payload,
    }


def make_customer_change(
    change_id: int, key: int, change_time: TimestampLike = DAY, **overrides
) -> dict:
    """Build a valid landed customer change. Without ``overrides``, its attributes match :func:`make_customer`."""
    metadata = {"change_id": change_id, "changed_at": utc_datetime(change_time)}
    return {**make_customer(key, onboarded_date="2022-01-01"), **metadata, **overrides}


def make_sla_change(
    change_id: int,
    service_code: str | None,
    effective_time: str | None,
    hours: int | None,
) -> dict:
    effective_at = effective_time and utc_datetime(effective_time)
    return {
        "change_id": change_id,
        "service_code": service_code,
        "effective_at": effective_at,
        "sla_hours": hours,
    }


def make_tracking_request(
    request_id: int, typed_number: str | None, when: TimestampLike = DAY
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": utc_datetime(when),
        "typed_number": typed_number,
        "channel": "web",
    }


DEFAULT_DIMENSIONS = {
    "dim_date": [
        make_date_row(date(2023, 1, 1) + timedelta(days)) for days in range(1096)
    ],
    "dim_carrier": [make_carrier(key) for key in (1, 2, 3)],
    "dim_facility": [make_facility(key) for key in range(1, 7)],
    "dim_service_level": [make_service(1, 24), make_service(2, 72)],
    "dim_customer": [make_customer(key) for key in range(1, 21)],
}


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of ``table``."""
    columns = {}
    for name, data_type in map(str.split, table.fields):
        values = [row[name] for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every input table. Omitted dimensions use the default rows; other omitted tables are empty."""
    rows_by_table = {**DEFAULT_DIMENSIONS, **rows}
    for table in INPUT_TABLES:
        write_rows(
            output_dir / f"{table.name}.parquet" / "part-0.parquet",
            table,
            rows_by_table.pop(table.name, []),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(output_dir)
