-- The rollup of all shipments, computed in one go.
SELECT facility_key, full_date, count(*) AS shipments_out,
    count(CASE WHEN status = 'delivered' THEN 1 END) AS delivered,
    count(CASE WHEN status = 'delayed' THEN 1 END) AS delayed,
    count(CASE WHEN status = 'lost' OR status = 'returned' THEN 1 END) AS failed,
    sum(shipping_cost)::DECIMAL(20, 2) AS revenue,
    (((20000 * count(*) + capacity_per_day) // (2::BIGINT * capacity_per_day)) * 0.0001)::DECIMAL(14, 4)
        AS capacity_utilisation
FROM fact_shipment
JOIN dim_date USING (date_key)
JOIN dim_facility ON facility_key = origin_facility_key
GROUP BY facility_key, full_date, capacity_per_day
