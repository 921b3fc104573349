-- The scans whose shipment is missing.
SELECT * FROM fact_scan_event ANTI JOIN fact_shipment USING (shipment_id)
