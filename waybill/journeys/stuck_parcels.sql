-- The open parcels that had not been seen for over 48 hours at the start of 2026.
WITH last_scans AS (
    SELECT * FROM fact_scan_event
    WHERE scanned_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY scanned_at DESC, scan_sequence DESC, scan_id DESC) = 1
)
SELECT shipment_id, tracking_number, carrier_key, declared_value, coalesce(scanned_at, shipped_at) AS last_seen_at,
    scan_type AS last_scan_type, facility_key AS last_facility_key,
    (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(last_seen_at)) / 3.6e9 AS idle_hours
FROM fact_shipment
LEFT JOIN last_scans USING (shipment_id)
WHERE status IN ('in_transit', 'delayed') AND delivered_at IS NULL
    AND shipped_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND idle_hours > 48
