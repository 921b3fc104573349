-- The numbered scans of parcel 1234567.
SELECT (row_number() OVER (ORDER BY scan_sequence, scan_id))::INT AS position, scan_type, scanned_at
FROM fact_scan_event
WHERE shipment_id = 1234567
