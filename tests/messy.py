"""Generate a small random warehouse dataset with frequent invalid values, ties, boundary cases and a few hot keys.

All data, including the corrupted messages, is synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from random import Random

from tests import rows
from waybill.operators.sizing import HOT_KEY_SETTING, SMALL_INPUT_SETTING
from waybill.quality.rules import SCAN_TYPES, SEGMENTS, STATUSES

# Disable size-based broadcasts and lower the hot-key threshold so this dataset's frequent keys count as hot.
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: 0,
    HOT_KEY_SETTING: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Start and end timestamps of the reporting periods, months and horizons used by the jobs.
_BOUNDARY_DATES = (
    "2023-01-01",
    "2024-01-01",
    "2024-03-04",
    "2025-01-01",
    "2025-03-03",
    "2025-06-01",
    "2025-07-01",
    "2025-10-01",
    "2025-11-01",
    "2025-12-15T12:00",
    "2026-01-01",
)
_EDGE_CASE_STRINGS = (
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines\r\nor\rthree",
    "Ünï 📦",
    "null",
)
_HOT_PARCEL, _HOT_MERCHANT = 1234567, 17
_BEYOND_32_BITS = 5_000_000_000


class MessyData:
    """Seeded generator of test rows for every input table."""

    def __init__(self, seed: int, num_parcels: int = 400) -> None:
        self._random = Random(seed)
        self._ids = [
            _HOT_PARCEL,
            997,
            1994,
            *(_BEYOND_32_BITS + 3 * index for index in range(num_parcels)),
        ]
        self._shipped = {shipment_id: self._moment() for shipment_id in self._ids}
        self._numbers = [f"T{shipment_id}" for shipment_id in self._ids] + [
            f"NEW{index}" for index in range(40)
        ]

    def tables(self) -> dict[str, list[dict]]:
        """Return the generated rows, keyed by table name."""
        return {
            "dim_facility": [self._facility(key) for key in range(1, 9)],
            "dim_customer": [self._customer(key) for key in range(1, 31)],
            "fact_shipment": self._shipments(),
            "fact_scan_event": self._scans(),
            "landed_shipments": self._with_copies(
                [self._record(index) for index in range(250)]
            ),
            "landed_scans": self._with_copies(
                [self._message(index) for index in range(300)]
            ),
            "landed_customers": self._with_copies(
                [self._change(index) for index in range(150)]
            ),
            "sla_changes": [self._sla_change(index) for index in range(14)],
            "tracking_requests": self._with_copies(
                [self._request(index) for index in range(200)]
            ),
        }

    def _one_of(self, *values):
        return self._random.choice(values)

    def _mostly(self, default, *alternatives, share: float = 0.04):
        return self._one_of(*alternatives) if self._random.random() < share else default

    def _near(self, base_time: str | datetime, *hour_offsets: float) -> datetime:
        return rows.utc_datetime(
            base_time,
            hours=self._one_of(*hour_offsets),
            microseconds=self._one_of(0, 0, 0, -1, 1),
        )

    def _moment(self) -> datetime:
        return self._near(self._one_of(*_BOUNDARY_DATES), 0, 0, -48, -24, 7.5, 24, 48)

    def _number(self) -> str:
        return self._mostly(self._one_of(*self._numbers), f"T{_HOT_PARCEL}", share=0.33)

    def _merchant(self) -> int:
        return self._mostly(self._random.randint(5, 31), _HOT_MERCHANT, share=0.33)

    def _with_copies(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self._random.sample(records, 10) + [records[0]] * 30
        self._random.shuffle(with_duplicates)
        return with_duplicates

    def _with_a_null(self, row: dict, *non_nullable_columns: str) -> dict:
        return self._mostly(
            row,
            {
                **row,
                self._one_of(
                    *(name for name in row if name not in non_nullable_columns)
                ): None,
            },
        )

    def _facility(self, key: int) -> dict:
        region = self._one_of("North", "Ärland", "south")
        capacity = self._one_of(1, 2, 32)
        return rows.make_facility(
            key,
            facility_name=f"Site {key % 3}",
            region=region,
            capacity_per_day=capacity,
        )

    def _customer(self, key: int) -> dict:
        onboarded_date = self._one_of(
            date(2022, 12, 31), date(2024, 1, 1), date(2025, 6, 30)
        )
        name = self._one_of(*_EDGE_CASE_STRINGS)
        return rows.make_customer(
            key,
            customer_name=name,
            segment=self._one_of(*SEGMENTS),
            onboarded_date=onboarded_date,
        )

    def _content(self, shipped_at: datetime) -> dict:
        return {
            "delivered_at": self._mostly(
                self._near(shipped_at, -3, 0, 0.05, 10, 24, 24, 72, 100),
                None,
                share=0.25,
            ),
            "status": self._mostly(
                "delivered", *STATUSES, *STATUSES, "Delivered", "lost ", share=0.5
            ),
            "weight_grams": self._mostly(self._one_of(1, 999, 30_000), 0, -250),
            "declared_value": self._mostly(
                self._one_of(0, "19.99", "9999999999.99"), "-0.01"
            ),
            "shipping_cost": self._mostly(self._one_of(0, 5, 5, 10, "0.05"), -5),
            "zone_count": self._mostly(self._random.randint(1, 7), 0, -1, 32767),
        }

    def _shipments(self) -> list[dict]:
        shipments = []
        for shipment_id, shipped_at in self._shipped.items():
            foreign_keys = {
                "carrier_key": self._mostly(self._one_of(1, 1, 2), 99),
                "origin_facility_key": self._mostly(self._random.randint(1, 7), 99),
                "dest_facility_key": self._mostly(self._random.randint(1, 3), -1),
                "service_key": self._mostly(self._one_of(1, 2), 0),
                "customer_key": self._merchant(),
                "date_key": self._mostly(
                    int(f"{shipped_at:%Y%m%d}"), 0, 20250230, 20241231
                ),
            }
            shipments.append(
                rows.make_shipment(
                    shipment_id, shipped_at, **foreign_keys, **self._content(shipped_at)
                )
            )
        for index in self._random.sample(range(3, len(shipments)), 60):
            original = self._mostly(self._one_of(*shipments), shipments[0], share=0.5)
            cost = self._mostly(original["shipping_cost"], 7, share=0.3)
            shipments[index] = {
                **original,
                "shipment_id": shipments[index]["shipment_id"],
                "shipping_cost": cost,
            }
        return [row for index, row in enumerate(shipments) if index % 40 != 2]

    def _scans(self) -> list[dict]:
        scans = []
        for shipment_id, event_time in self._shipped.items():
            for step in range(
                1,
                1
                + (
                    600
                    if shipment_id == _HOT_PARCEL
                    else self._one_of(0, 1, 2, 3, 4, 9)
                ),
            ):
                event_time = self._near(
                    event_time,
                    -2,
                    0,
                    1,
                    5,
                    24,
                    48,
                    *([] if shipment_id == _HOT_PARCEL else [720]),
                )
                sequence = self._mostly(step % 40, 0, step - 1, step + 1, share=0.1)
                scan_type = self._mostly(
                    self._one_of(*SCAN_TYPES, "arrived"), "ARRIVED", " departed"
                )
                scanned_at = self._mostly(
                    event_time, "1969-12-31T23:59:59.5", "2026-04-01", share=0.01
                )
                facility_key = self._mostly(self._one_of(1, 1, 2, 3, 4, 5), 99)
                scans.append(
                    rows.make_scan(
                        0, shipment_id, sequence, scanned_at, scan_type, facility_key
                    )
                )
        scans += self._random.sample(scans, 60) + [scans[0]] * 30
        scan_ids = self._random.sample(
            range(_BEYOND_32_BITS, _BEYOND_32_BITS + 3 * len(scans)), len(scans)
        )
        return [{**row, "scan_id": scan_id} for row, scan_id in zip(scans, scan_ids)]

    def _record(self, record_id: int) -> dict:
        shipped_at = self._moment()
        values = {
            "landed_at": self._near("2025-12-15", 0, 24, 480),
            "changed_at": self._near("2025-12-14", 0, 1),
            "carrier_code": self._mostly(self._one_of("C1", "C3"), "c1", "C1 "),
            "origin_code": self._mostly(self._one_of("F1", "F8"), ""),
            "customer_code": f"M{self._merchant()}",
            "remark": self._one_of(None, *_EDGE_CASE_STRINGS),
        }
        row = rows.record(
            record_id, self._number(), shipped_at, **values, **self._content(shipped_at)
        )
        return self._with_a_null(row, "record_id", "landed_at")

    def _message(self, message_id: int) -> dict:
        scanned_at = self._near(
            self._one_of("2023-01-01", "2025-12-20", "2025-12-20", "2026-04-01"), 0, 0.5
        )
        tz = timezone(timedelta(minutes=self._one_of(0, 345, -180)))
        json_text = rows.payload(
            tracking_number=self._mostly(self._number(), None, 7, "t997"),
            scanned_at=self._mostly(
                scanned_at.astimezone(tz).isoformat(),
                "2025-02-30T10:00:00Z",
                "2025-12-20T10:00:00",
            ),
            facility_code=self._mostly(self._one_of("F1", "F2"), "f1", ["F1"]),
            scan_type=self._mostly(
                self._one_of("arrived", "exception"), "Arrived", True
            ),
            scan_sequence=self._mostly(
                self._one_of(1, 2, 50, 32767), 0, 32768, "3", 2.5
            ),
            device=self._one_of({"unit": "U/1"}, {"unit": 4}, "handheld", None),
            remark=self._one_of(None, 12, *_EDGE_CASE_STRINGS),
        )
        raw_payload = self._mostly(
            json_text,
            None,
            "",
            json_text[:-1],
            json_text[:60],
            f"{json_text} x",
            f"[{json_text}]",
            "PING",
            share=0.1,
        )
        return rows.make_message(
            message_id, raw_payload, self._near(scanned_at, -1, 1, 24)
        )

    def _change(self, change_id: int) -> dict:
        values = {
            "customer_name": self._one_of("Same", "Same", "Same "),
            "segment": self._mostly(self._one_of("sme", "enterprise"), "SME", ""),
            "country_code": self._mostly("XA", "X", "XAA", "📦", "📦📦", share=0.1),
            "onboarded_date": self._mostly(
                "2024-02-29", "2023-02-29", "2024-3-7", "2024-02-29\n", "", share=0.1
            ),
        }
        row = rows.make_customer_change(
            change_id,
            self._mostly(self._merchant(), 31, 32, 33, share=0.1),
            self._moment(),
            **values,
        )
        return self._with_a_null(row, "change_id")

    def _sla_change(self, change_id: int) -> dict:
        service_code = self._mostly("S1", "s1", None, share=0.2)
        effective_date = self._one_of(None, *_BOUNDARY_DATES[1:7])
        return rows.make_sla_change(
            change_id, service_code, effective_date, self._one_of(10, 10, 72, 0, None)
        )

    def _request(self, request_id: int) -> dict:
        tracking_number = self._number()
        malformed_inputs = (
            None,
            "",
            f"  {tracking_number.lower()} ",
            f"{tracking_number}\t",
            f"\N{NO-BREAK SPACE}{tracking_number}",
        )
        user_input = self._mostly(tracking_number, *malformed_inputs, share=0.3)
        shipped_at = (
            self._shipped.get(int(tracking_number[1:]))
            if tracking_number.startswith("T")
            else self._moment()
        )
        return rows.make_tracking_request(
            request_id, user_input, self._near(shipped_at, -5, 0, 1, 24, 500, 3000)
        )
