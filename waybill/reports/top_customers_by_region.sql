-- The merchants that fewer than five others outspent in an origin region in 2025.
WITH spenders AS (
    SELECT region, customer_key, count(*) AS shipments, (sum(shipping_cost) * 100)::HUGEINT AS cents
    FROM fact_shipment
    SEMI JOIN dim_customer USING (customer_key)
    JOIN dim_facility ON facility_key = origin_facility_key
    WHERE year(shipped_at AT TIME ZONE 'UTC') = 2025
    GROUP BY ALL
),
regions AS (SELECT region, nullif(sum(cents), 0) AS total, max(cents, 5) AS highest FROM spenders GROUP BY region)
SELECT region, list_position(highest, cents) AS spend_rank, customer_key, customer_name, segment, shipments,
    (cents::BIGINT * 0.01)::DECIMAL(20, 2) AS total_spend,
    ((sign(cents * total) * ((20000 * abs(cents) + abs(total)) // (2 * abs(total))))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS pct_of_region
FROM spenders
JOIN regions USING (region)
JOIN dim_customer USING (customer_key)
WHERE list_contains(highest, cents)
