-- The tracking numbers that several shipments hold.
SELECT tracking_number, count(*) AS copies, min(shipment_id) AS first_shipment_id,
    max(shipment_id) AS last_shipment_id,
    (sum(shipping_cost) - arg_min(shipping_cost, shipment_id))::DECIMAL(20, 2) AS surplus_revenue,
    any_value(variants) = 1 AS identical
FROM fact_shipment
JOIN (
    SELECT tracking_number, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (shipment_id) FROM fact_shipment)
    GROUP BY tracking_number
) USING (tracking_number)
GROUP BY tracking_number
HAVING copies > 1
