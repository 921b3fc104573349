-- The rows that a build stores and rejects, per table.
WITH judged_shipments AS (
    SELECT *,
        date_key IN (SELECT date_key FROM dim_date)
        AND carrier_key IN (SELECT carrier_key FROM dim_carrier)
        AND origin_facility_key IN (SELECT facility_key FROM dim_facility)
        AND dest_facility_key IN (SELECT facility_key FROM dim_facility)
        AND service_key IN (SELECT service_key FROM dim_service_level)
        AND customer_key IN (SELECT customer_key FROM dim_customer)
        AND shipped_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND shipped_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        AND weight_grams > 0 AND zone_count > 0 AND declared_value >= 0 AND shipping_cost >= 0
        AND status IN ('in_transit', 'delivered', 'delayed', 'lost', 'returned')
        AND (delivered_at IS NULL OR delivered_at >= shipped_at) AS valid
    FROM fact_shipment
),
judged_scans AS (
    SELECT *,
        shipment_id IN (SELECT shipment_id FROM judged_shipments WHERE valid)
        AND facility_key IN (SELECT facility_key FROM dim_facility)
        AND scanned_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND scanned_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
        AND scan_sequence > 0
        AND scan_type IN ('accepted', 'departed', 'arrived', 'out_for_delivery', 'delivered', 'exception') AS valid
    FROM fact_scan_event
)
SELECT 'fact_shipment' AS table_name, count(*) FILTER (valid) AS rows_stored,
    count(*) FILTER (NOT valid) AS rows_rejected,
    (count(DISTINCT date_trunc('month', shipped_at AT TIME ZONE 'UTC')::DATE) FILTER (valid))::INT AS months
FROM judged_shipments
UNION ALL
SELECT 'fact_scan_event', count(*) FILTER (valid), count(*) FILTER (NOT valid),
    (count(DISTINCT date_trunc('month', scanned_at AT TIME ZONE 'UTC')::DATE) FILTER (valid))::INT
FROM judged_scans
UNION ALL
SELECT 'daily_facility_throughput', count(DISTINCT (origin_facility_key, date_key)), 0, NULL
FROM judged_shipments WHERE valid
UNION ALL SELECT 'dim_date', count(*), 0, NULL FROM dim_date
UNION ALL SELECT 'dim_carrier', count(*), 0, NULL FROM dim_carrier
UNION ALL SELECT 'dim_facility', count(*), 0, NULL FROM dim_facility
UNION ALL SELECT 'dim_service_level', count(*), 0, NULL FROM dim_service_level
UNION ALL SELECT 'dim_customer', count(*), 0, NULL FROM dim_customer
