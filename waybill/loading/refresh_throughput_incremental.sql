-- The rollup rebuilt in full after merging the landed records, with the days that they touch.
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
),
merged AS (
    SELECT w.date_key, w.origin_facility_key, w.status, w.shipping_cost
    FROM winners w LEFT JOIN fact_shipment USING (tracking_number)
    UNION ALL
    SELECT date_key, origin_facility_key, status, shipping_cost
    FROM fact_shipment ANTI JOIN winners USING (tracking_number)
),
touched AS (
    SELECT date_key FROM winners UNION SELECT date_key FROM fact_shipment SEMI JOIN winners USING (tracking_number)
)
SELECT facility_key, full_date, count(*) AS shipments_out,
    count(CASE WHEN status = 'delivered' THEN 1 END) AS delivered,
    count(CASE WHEN status = 'delayed' THEN 1 END) AS delayed,
    count(CASE WHEN status = 'lost' OR status = 'returned' THEN 1 END) AS failed,
    sum(shipping_cost)::DECIMAL(20, 2) AS revenue,
    bool_or(date_key IN (SELECT date_key FROM touched)) AS day_touched
FROM merged
JOIN dim_date USING (date_key)
JOIN dim_facility ON facility_key = origin_facility_key
GROUP BY facility_key, full_date
