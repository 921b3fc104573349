-- How often and how fast one scan type follows another, per carrier.
WITH pairs AS (
    SELECT shipment_id, scan_type AS from_type, lead(scan_type) OVER journey AS to_type,
        (epoch_us(lead(scanned_at) OVER journey) - epoch_us(scanned_at)) / 3.6e9 AS hours
    FROM fact_scan_event
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY scan_sequence, scan_id)
)
SELECT carrier_code, from_type, to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY carrier_code, from_type) AS share, avg(hours) AS avg_hours
FROM pairs
JOIN fact_shipment USING (shipment_id)
JOIN dim_carrier USING (carrier_key)
WHERE to_type IS NOT NULL
GROUP BY carrier_code, from_type, to_type
