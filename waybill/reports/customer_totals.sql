-- The lifetime shipments and spend of merchant 17.
SELECT count(shipment_id) AS shipments, sum(shipping_cost)::DECIMAL(20, 2) AS total_spend
FROM fact_shipment
WHERE customer_key = 17
