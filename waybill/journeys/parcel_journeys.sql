-- One row for each parcel's whole journey.
WITH steps AS (
    SELECT *, row_number() OVER journey AS step, facility_key IS DISTINCT FROM lag(facility_key) OVER journey AS moved,
        epoch_us(scanned_at) - epoch_us(lag(scanned_at) OVER journey) AS gap
    FROM fact_scan_event
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY scan_sequence, scan_id)
)
SELECT shipment_id, count(*) AS scans, count(DISTINCT facility_key) AS facilities,
    count(*) FILTER (scan_type = 'exception') AS exceptions, min(scanned_at) AS first_scan_at,
    max(scanned_at) AS last_scan_at, arg_max(scan_type, step) AS last_scan_type, max(gap) AS longest_gap_micros,
    string_agg(coalesce(facility_code, '?'), '>' ORDER BY step) FILTER (moved) AS route
FROM steps
LEFT JOIN dim_facility USING (facility_key)
GROUP BY shipment_id
