-- The repeats of every primary and business key. Each row is numbered among the rows with its key value.
WITH numbered (table_name, key_columns, copies) AS (
    SELECT 'dim_date', 'date_key',
        ARRAY(SELECT row_number() OVER (PARTITION BY date_key) FROM dim_date)
    UNION ALL
    SELECT 'dim_date', 'full_date',
        ARRAY(SELECT row_number() OVER (PARTITION BY full_date) FROM dim_date)
    UNION ALL
    SELECT 'dim_carrier', 'carrier_key',
        ARRAY(SELECT row_number() OVER (PARTITION BY carrier_key) FROM dim_carrier)
    UNION ALL
    SELECT 'dim_carrier', 'carrier_code',
        ARRAY(SELECT row_number() OVER (PARTITION BY carrier_code) FROM dim_carrier)
    UNION ALL
    SELECT 'dim_facility', 'facility_key',
        ARRAY(SELECT row_number() OVER (PARTITION BY facility_key) FROM dim_facility)
    UNION ALL
    SELECT 'dim_facility', 'facility_code',
        ARRAY(SELECT row_number() OVER (PARTITION BY facility_code) FROM dim_facility)
    UNION ALL
    SELECT 'dim_service_level', 'service_key',
        ARRAY(SELECT row_number() OVER (PARTITION BY service_key) FROM dim_service_level)
    UNION ALL
    SELECT 'dim_service_level', 'service_code',
        ARRAY(SELECT row_number() OVER (PARTITION BY service_code) FROM dim_service_level)
    UNION ALL
    SELECT 'dim_customer', 'customer_key',
        ARRAY(SELECT row_number() OVER (PARTITION BY customer_key) FROM dim_customer)
    UNION ALL
    SELECT 'dim_customer', 'customer_code',
        ARRAY(SELECT row_number() OVER (PARTITION BY customer_code) FROM dim_customer)
    UNION ALL
    SELECT 'fact_shipment', 'shipment_id,shipped_at',
        ARRAY(SELECT row_number() OVER (PARTITION BY shipment_id, shipped_at) FROM fact_shipment)
    UNION ALL
    SELECT 'fact_shipment', 'tracking_number',
        ARRAY(SELECT row_number() OVER (PARTITION BY tracking_number) FROM fact_shipment)
    UNION ALL
    SELECT 'fact_scan_event', 'scan_id,scanned_at',
        ARRAY(SELECT row_number() OVER (PARTITION BY scan_id, scanned_at) FROM fact_scan_event)
    UNION ALL
    SELECT 'fact_scan_event', 'shipment_id,scan_sequence',
        ARRAY(SELECT row_number() OVER (PARTITION BY shipment_id, scan_sequence) FROM fact_scan_event)
)
SELECT table_name, key_columns, len(copies) AS row_count,
    len([n FOR n IN copies IF n = 2]) AS repeated_keys, len([n FOR n IN copies IF n > 1]) AS surplus_rows
FROM numbered
