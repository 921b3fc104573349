-- The rows whose time lies outside the declared months.
WITH times (table_name, row_id, event_at, fact, last_month) AS (
    SELECT 'fact_shipment', shipment_id, shipped_at, 'fact_shipment', DATE '2025-12-01' FROM fact_shipment
    UNION SELECT 'landed_shipments', record_id, shipped_at, 'fact_shipment', DATE '2025-12-01' FROM landed_shipments
    UNION SELECT 'fact_scan_event', scan_id, scanned_at, 'fact_scan_event', DATE '2026-03-01' FROM fact_scan_event
)
SELECT table_name, row_id, event_at, fact || strftime(event_at AT TIME ZONE 'UTC', '_%Y_%m') AS missing_partition
FROM times
WHERE date_trunc('month', event_at AT TIME ZONE 'UTC')::DATE NOT BETWEEN DATE '2023-01-01' AND last_month
