-- The hours that parcels wait after each kind of scan at each facility.
WITH waits AS (
    SELECT *, epoch_us(lead(scanned_at) OVER journey) - epoch_us(scanned_at) AS micros
    FROM fact_scan_event
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY scan_sequence, scan_id)
)
SELECT facility_code, scan_type, count(*) AS dwells, avg(micros / 3.6e9) AS avg_hours,
    quantile_cont(micros / 3.6e9, 0.5) AS median_hours, quantile_cont(micros / 3.6e9, 0.95) AS p95_hours,
    max(micros / 3.6e9) AS max_hours
FROM waits
JOIN dim_facility USING (facility_key)
WHERE micros >= 0
GROUP BY ALL
