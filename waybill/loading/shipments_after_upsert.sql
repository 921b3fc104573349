-- The shipment fact after merging the landed records. The ids of inserted rows are free, and null here.
WITH valid_records AS (
    SELECT l.*, carrier_key, service_key, customer_key,
        o.facility_key AS origin_facility_key, d.facility_key AS dest_facility_key,
        strftime(shipped_at AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT AS date_key
    FROM landed_shipments l
    JOIN dim_carrier USING (carrier_code)
    JOIN dim_service_level USING (service_code)
    JOIN dim_customer USING (customer_code)
    JOIN dim_facility o ON o.facility_code = origin_code
    JOIN dim_facility d ON d.facility_code = dest_code
    WHERE changed_at IS NOT NULL AND tracking_number IS NOT NULL
        AND shipped_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND shipped_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        AND weight_grams > 0 AND zone_count > 0 AND declared_value >= 0 AND shipping_cost >= 0
        AND status IN ('in_transit', 'delivered', 'delayed', 'lost', 'returned')
        AND (delivered_at IS NULL OR delivered_at >= shipped_at)
),
winners AS (
    SELECT * FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY changed_at DESC, record_id DESC) = 1
)
SELECT shipment_id, tracking_number, shipped_at, delivered_at, date_key, carrier_key, origin_facility_key,
    dest_facility_key, service_key, customer_key, weight_grams, declared_value, shipping_cost, zone_count, status,
    CASE WHEN shipment_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM winners
LEFT JOIN (SELECT shipment_id, tracking_number FROM fact_shipment) USING (tracking_number)
UNION ALL
SELECT *, 'kept' FROM fact_shipment ANTI JOIN winners USING (tracking_number)
