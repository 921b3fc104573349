-- Each period before 2026 in which an undelivered parcel went over 48 hours without a scan.
WITH instants AS (
    SELECT shipment_id, scanned_at, arg_max(facility_key, scan_id) AS facility_key,
        bool_or(scan_type = 'delivered') AS delivered
    FROM fact_scan_event
    WHERE scanned_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY ALL
)
SELECT shipment_id, scanned_at AS silent_since, lead(scanned_at) OVER in_time AS resumed_at, facility_key
FROM instants
WINDOW in_time AS (PARTITION BY shipment_id ORDER BY scanned_at)
QUALIFY NOT bool_or(delivered) OVER in_time
    AND coalesce(resumed_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') > scanned_at + to_hours(48)
