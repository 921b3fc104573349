-- Every merchant's lifetime spend, rank and cumulative share.
WITH totals AS (
    SELECT customer_key, count(shipment_id) AS shipments, coalesce(sum(shipping_cost), 0)::DECIMAL(20, 2) AS total_spend
    FROM dim_customer
    LEFT JOIN fact_shipment USING (customer_key)
    GROUP BY customer_key
)
SELECT *, rank() OVER from_the_top AS spend_rank,
    (sum(total_spend) OVER from_the_top)::DOUBLE / nullif(sum(total_spend) OVER (), 0)::DOUBLE AS cumulative_share
FROM totals
WINDOW from_the_top AS (ORDER BY total_spend DESC)
