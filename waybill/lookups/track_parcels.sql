-- The answer to every tracking request.
WITH requests AS (
    SELECT DISTINCT request_id, requested_at,
        translate(trim(typed_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS number
    FROM tracking_requests
),
matched AS (
    SELECT request_id, requested_at, count(shipment_id) AS matches, min(shipment_id) AS shipment_id
    FROM requests
    LEFT JOIN fact_shipment ON tracking_number = number
    GROUP BY ALL
)
SELECT request_id, matches, shipment_id, tracking_number, status, shipped_at, delivered_at, carrier_code
FROM matched
LEFT JOIN fact_shipment USING (shipment_id)
LEFT JOIN dim_carrier USING (carrier_key)
