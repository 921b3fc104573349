-- Every fact value that its dimension lacks.
WITH broken (table_name, row_id, column_name, missing_key) AS (
    SELECT 'fact_shipment', shipment_id, 'date_key', date_key FROM fact_shipment
    WHERE date_key NOT IN (SELECT date_key FROM dim_date)
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'carrier_key', carrier_key FROM fact_shipment
    WHERE carrier_key NOT IN (SELECT carrier_key FROM dim_carrier)
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'origin_facility_key', origin_facility_key FROM fact_shipment
    WHERE origin_facility_key NOT IN (SELECT facility_key FROM dim_facility)
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'dest_facility_key', dest_facility_key FROM fact_shipment
    WHERE dest_facility_key NOT IN (SELECT facility_key FROM dim_facility)
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'service_key', service_key FROM fact_shipment
    WHERE service_key NOT IN (SELECT service_key FROM dim_service_level)
    UNION ALL
    SELECT 'fact_shipment', shipment_id, 'customer_key', customer_key FROM fact_shipment
    WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)
    UNION ALL
    SELECT 'fact_scan_event', scan_id, 'facility_key', facility_key FROM fact_scan_event
    WHERE facility_key NOT IN (SELECT facility_key FROM dim_facility)
)
SELECT * FROM broken
