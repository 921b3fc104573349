-- Monthly spend by the merchant's stored segment and its segment at shipping time.
WITH valid_changes AS (
    SELECT DISTINCT * FROM landed_customers
    WHERE changed_at IS NOT NULL AND customer_code IS NOT NULL AND customer_name IS NOT NULL
        AND segment IN ('enterprise', 'mid_market', 'sme', 'marketplace') AND length(country_code) = 2
        AND regexp_full_match(onboarded_date, '\d{4}-\d\d-\d\d') AND year(try_cast(onboarded_date AS DATE)) > 0
),
segments AS (
    SELECT customer_code, changed_at, arg_max(segment, change_id) AS segment FROM valid_changes GROUP BY ALL
)
SELECT date_trunc('month', shipped_at AT TIME ZONE 'UTC')::DATE AS month, d.segment AS stored_segment,
    coalesce(s.segment, d.segment) AS segment_then, count(*) AS shipments, count(DISTINCT customer_key) AS merchants,
    sum(shipping_cost)::DECIMAL(20, 2) AS spend
FROM fact_shipment
JOIN dim_customer d USING (customer_key)
ASOF LEFT JOIN segments s ON s.customer_code = d.customer_code AND shipped_at >= changed_at
GROUP BY ALL
