-- The scans of the parcels whose id is divisible by 997.
SELECT scan_id, shipment_id, scan_sequence, scan_type, scanned_at, tracking_number
FROM fact_scan_event
LEFT JOIN fact_shipment USING (shipment_id)
WHERE shipment_id % 997 = 0
