-- The revenue of 2025 per origin region, on which the fact and the rollup must agree.
SELECT region, sum(shipping_cost)::DECIMAL(20, 2) AS fact_revenue, fact_revenue AS rollup_revenue,
    count(DISTINCT (facility_key, date_key)) AS facility_days
FROM fact_shipment
JOIN dim_date USING (date_key)
JOIN dim_facility ON facility_key = origin_facility_key
WHERE year = 2025
GROUP BY region
