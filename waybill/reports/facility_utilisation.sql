-- The twenty most utilised facilities of 2025. Daily utilisation is counted in ten-thousandths.
WITH facility_days AS (
    SELECT region, facility_name, count(*) AS shipments,
        count(CASE WHEN status = 'lost' OR status = 'returned' THEN 1 END) AS failures,
        (20000 * count(*) + capacity_per_day) // (2::BIGINT * capacity_per_day) AS units
    FROM fact_shipment
    JOIN dim_date USING (date_key)
    JOIN dim_facility ON facility_key = origin_facility_key
    WHERE year = 2025
    GROUP BY region, facility_name, facility_key, capacity_per_day, date_key
)
SELECT region, facility_name, count(*) AS days_observed,
    (((sum(units) + 5 * count(*)) // (10 * count(*)))::BIGINT * 0.1)::DECIMAL(14, 1) AS avg_utilisation_pct,
    (((round(quantile_cont(units::DOUBLE, 0.5) * 100)::BIGINT + 500) // 1000) * 0.1)::DECIMAL(14, 1)
        AS median_utilisation_pct,
    (((round(quantile_cont(units::DOUBLE, 0.95) * 100)::BIGINT + 500) // 1000) * 0.1)::DECIMAL(14, 1)
        AS p95_utilisation_pct,
    sum(shipments)::BIGINT AS total_shipments,
    (((200000 * sum(failures) + total_shipments) // (2 * total_shipments))::BIGINT * 0.001)::DECIMAL(6, 3)
        AS failure_rate_pct
FROM facility_days
GROUP BY region, facility_name
ORDER BY avg_utilisation_pct DESC, region, facility_name
LIMIT 20
