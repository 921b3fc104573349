-- The rows that each month of both facts keeps and loses when everything before 2024 expires.
WITH fates AS (
    SELECT 'fact_shipment' AS table_name, shipped_at AS happened_at, false AS follows_shipment FROM fact_shipment
    UNION ALL
    SELECT 'fact_scan_event', scanned_at,
        shipment_id IN (SELECT shipment_id FROM fact_shipment WHERE shipped_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
    FROM fact_scan_event
)
SELECT table_name, date_trunc('month', happened_at AT TIME ZONE 'UTC')::DATE AS month, count(*) AS rows_before,
    count(*) FILTER (happened_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND NOT follows_shipment) AS rows_kept,
    rows_before - rows_kept AS rows_dropped
FROM fates
GROUP BY table_name, month
