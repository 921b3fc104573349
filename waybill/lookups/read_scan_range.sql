-- The scans of June 2025.
SELECT * FROM fact_scan_event WHERE date_trunc('month', scanned_at AT TIME ZONE 'UTC')::DATE = DATE '2025-06-01'
