-- Totals for every combination of year, origin region, segment and product.
SELECT coalesce(year::VARCHAR, '(all)') AS year, coalesce(region, '(all)') AS region,
    coalesce(segment, '(all)') AS segment, coalesce(service_code, '(all)') AS service_code,
    count(*) AS shipments, count(DISTINCT customer_key) AS merchants, sum(shipping_cost)::DECIMAL(20, 2) AS revenue
FROM fact_shipment
JOIN dim_date USING (date_key)
JOIN dim_facility ON facility_key = origin_facility_key
JOIN dim_customer USING (customer_key)
JOIN dim_service_level USING (service_key)
GROUP BY CUBE (year, region, segment, service_code)
HAVING count(*) > 0
