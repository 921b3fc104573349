-- The scorecard of every origin and destination.
SELECT o.facility_code AS origin_code, d.facility_code AS dest_code, count(*) AS shipments,
    sum(shipping_cost)::DECIMAL(20, 2) AS revenue,
    CASE WHEN sum(weight_grams) > 0 THEN 1000 * sum(shipping_cost)::DOUBLE / sum(weight_grams) END AS cost_per_kg,
    count(*) FILTER (transit >= 0) AS timed, count(*) FILTER (transit > sla_hours * 3600000000) AS breaches,
    median(transit / 3.6e9) FILTER (transit >= 0) AS median_transit_hours
FROM (SELECT *, epoch_us(delivered_at) - epoch_us(shipped_at) AS transit FROM fact_shipment)
JOIN dim_service_level USING (service_key)
JOIN dim_facility o ON o.facility_key = origin_facility_key
JOIN dim_facility d ON d.facility_key = dest_facility_key
GROUP BY ALL
