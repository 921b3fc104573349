-- The shipments whose carrier is missing.
SELECT shipment_id, tracking_number, shipped_at, carrier_key
FROM fact_shipment ANTI JOIN dim_carrier USING (carrier_key)
