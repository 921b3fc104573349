-- Each merchant's twenty newest shipments.
SELECT customer_key,
    (row_number() OVER (PARTITION BY customer_key ORDER BY shipped_at DESC, shipment_id))::INT AS position,
    shipment_id, tracking_number, shipped_at, status, shipping_cost
FROM fact_shipment
QUALIFY position <= 20
