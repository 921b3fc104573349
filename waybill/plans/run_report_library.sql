-- The number of rows of each standing report.
SELECT 'carrier_sla' AS report, count(*) FILTER (shipments > 1000) AS row_count
FROM (
    SELECT year, quarter, carrier_key, count(*) AS shipments
    FROM fact_shipment
    JOIN dim_date USING (date_key)
    JOIN dim_carrier USING (carrier_key)
    JOIN dim_service_level USING (service_key)
    WHERE status = 'delivered' AND year(shipped_at AT TIME ZONE 'UTC') = 2025
    GROUP BY ALL
)
UNION ALL
SELECT 'carrier_monthly_trend', count(DISTINCT (carrier_key, date_trunc('month', shipped_at AT TIME ZONE 'UTC')::DATE))
FROM fact_shipment
JOIN dim_carrier USING (carrier_key)
WHERE year(shipped_at AT TIME ZONE 'UTC') IN (2024, 2025)
UNION ALL
SELECT 'top_customers_by_region', count(*)
FROM (
    SELECT region
    FROM fact_shipment
    JOIN dim_customer USING (customer_key)
    JOIN dim_facility ON facility_key = origin_facility_key
    WHERE year(shipped_at AT TIME ZONE 'UTC') = 2025
    GROUP BY region, customer_key
    QUALIFY rank() OVER (PARTITION BY region ORDER BY sum(shipping_cost) DESC) <= 5
)
UNION ALL
SELECT 'journey_dwell', count(*) FROM fact_scan_event JOIN dim_facility USING (facility_key)
UNION ALL
SELECT 'facility_utilisation', least(20, count(DISTINCT (region, facility_name)))
FROM fact_shipment
JOIN dim_date USING (date_key)
JOIN dim_facility ON facility_key = origin_facility_key
WHERE year = 2025
UNION ALL
SELECT 'peak_season_effect', count(DISTINCT region)
FROM fact_shipment
JOIN dim_date USING (date_key)
JOIN dim_facility ON facility_key = origin_facility_key
