-- The shipments whose status is not 'delivered'.
SELECT shipment_id, carrier_key, carrier_code, shipped_at, delivered_at, tracking_number, status, customer_key,
    declared_value
FROM fact_shipment
LEFT JOIN dim_carrier USING (carrier_key)
WHERE status != 'delivered'
