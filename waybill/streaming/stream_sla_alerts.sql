-- The scans made after their parcel was due, within thirty days of shipping.
SELECT scan_id, shipment_id, carrier_key, shipped_at + to_hours(sla_hours) AS due_at,
    scanned_at, scan_type, facility_key
FROM fact_scan_event
JOIN fact_shipment USING (shipment_id)
JOIN dim_service_level USING (service_key)
WHERE scanned_at > due_at AND scanned_at <= shipped_at + to_hours(30 * 24)
