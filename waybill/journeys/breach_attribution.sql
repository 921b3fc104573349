-- The breaches charged to each facility and scan type, by each late parcel's longest wait.
WITH waits AS (
    SELECT *, epoch_us(lead(scanned_at) OVER journey) - epoch_us(scanned_at) AS micros
    FROM fact_scan_event
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY scan_sequence, scan_id)
),
longest AS (
    SELECT * FROM waits
    WHERE micros IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY micros DESC, scan_sequence, scan_id) = 1
)
SELECT facility_key, scan_type, count(*) AS breaches, sum(micros) / 3.6e9 AS wait_hours,
    sum(epoch_us(delivered_at) - epoch_us(shipped_at) - sla_hours * 3600000000) / 3.6e9 AS excess_hours
FROM longest
JOIN fact_shipment USING (shipment_id)
JOIN dim_service_level USING (service_key)
WHERE epoch_us(delivered_at) - epoch_us(shipped_at) > sla_hours * 3600000000
GROUP BY ALL
