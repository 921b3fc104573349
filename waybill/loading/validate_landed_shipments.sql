-- Each landed shipment record with the rules that it breaks.
WITH judged AS (
    SELECT record_id, tracking_number, copies,
        concat_ws(',',
            CASE WHEN changed_at IS NULL OR tracking_number IS NULL OR shipped_at IS NULL OR carrier_code IS NULL
                OR origin_code IS NULL OR dest_code IS NULL OR service_code IS NULL OR customer_code IS NULL
                OR weight_grams IS NULL OR declared_value IS NULL OR shipping_cost IS NULL OR zone_count IS NULL
                OR status IS NULL THEN 'missing_value' END,
            CASE WHEN carrier_code NOT IN (SELECT carrier_code FROM dim_carrier)
                OR origin_code NOT IN (SELECT facility_code FROM dim_facility)
                OR dest_code NOT IN (SELECT facility_code FROM dim_facility)
                OR service_code NOT IN (SELECT service_code FROM dim_service_level)
                OR customer_code NOT IN (SELECT customer_code FROM dim_customer) THEN 'unknown_code' END,
            CASE WHEN year(shipped_at AT TIME ZONE 'UTC') NOT BETWEEN 2023 AND 2025 THEN 'no_month' END,
            CASE WHEN weight_grams <= 0 OR zone_count <= 0 OR declared_value < 0 OR shipping_cost < 0
                THEN 'bad_measure' END,
            CASE WHEN status NOT IN ('in_transit', 'delivered', 'delayed', 'lost', 'returned') THEN 'bad_status' END,
            CASE WHEN delivered_at < shipped_at THEN 'negative_transit' END
        ) AS reasons
    FROM (SELECT *, count(*) AS copies FROM landed_shipments GROUP BY ALL)
)
SELECT *, reasons = '' AS valid FROM judged
