-- How often the parcels of each carrier and outcome are asked about.
WITH requests AS (
    SELECT DISTINCT request_id,
        translate(trim(typed_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS number
    FROM tracking_requests
),
matched AS (
    SELECT request_id, min(shipment_id) AS shipment_id
    FROM requests
    JOIN fact_shipment ON tracking_number = number
    GROUP BY ALL
)
SELECT carrier_code,
    CASE
        WHEN status IN ('lost', 'returned') THEN 'failed'
        WHEN delivered_at IS NULL THEN 'undelivered'
        WHEN epoch_us(delivered_at) - epoch_us(shipped_at) > sla_hours * 3600000000 THEN 'late'
        ELSE 'on_time'
    END AS outcome,
    count(DISTINCT shipment_id) AS parcels,
    count(DISTINCT shipment_id) FILTER (request_id IS NOT NULL) AS parcels_asked_about,
    count(request_id) AS requests,
    count(request_id) / count(DISTINCT shipment_id) AS requests_per_parcel
FROM fact_shipment
JOIN dim_carrier USING (carrier_key)
JOIN dim_service_level USING (service_key)
LEFT JOIN matched USING (shipment_id)
GROUP BY ALL
