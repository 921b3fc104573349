-- The rollup: one row per origin facility and day.
WITH totals AS (
    SELECT date_key, origin_facility_key AS facility_key, sum(weight_grams) AS grams,
        count(*) AS shipments_out,
        count(CASE WHEN status = 'delivered' THEN 1 END) AS delivered,
        count(CASE WHEN status = 'delayed' THEN 1 END) AS delayed,
        count(CASE WHEN status = 'lost' OR status = 'returned' THEN 1 END) AS failed,
        sum(shipping_cost)::DECIMAL(20, 2) AS revenue
    FROM fact_shipment
    GROUP BY ALL
)
SELECT full_date, year, month, is_peak_season, facility_key, facility_code, facility_name, region, capacity_per_day,
    shipments_out, delivered, delayed, failed, revenue,
    (grams::BIGINT * 0.001)::DECIMAL(22, 3) AS total_weight_kg,
    (((20000 * shipments_out + capacity_per_day) // (2::BIGINT * capacity_per_day)) * 0.0001)::DECIMAL(14, 4)
        AS capacity_utilisation
FROM totals
JOIN dim_date USING (date_key)
JOIN dim_facility USING (facility_key)
