-- Each scan at a known facility, with the parcel's next such scan.
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY scan_sequence, scan_id) AS step
    FROM fact_scan_event
    JOIN dim_facility USING (facility_key)
)
SELECT a.scan_id, a.shipment_id, a.scan_sequence, a.scan_type, a.facility_name, a.scanned_at,
    b.scanned_at AS next_scan_at, epoch_us(b.scanned_at) - epoch_us(a.scanned_at) AS dwell_micros,
    b.scan_type AS next_scan_type
FROM steps a
LEFT JOIN steps b ON b.shipment_id = a.shipment_id AND b.step = a.step + 1
