-- The last scan that each tracking request could see.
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
SELECT request_id, m.shipment_id, count(scan_id) OVER (PARTITION BY request_id) AS scans_so_far,
    scan_type, facility_key, scanned_at
FROM matched m
LEFT JOIN fact_scan_event s ON s.shipment_id = m.shipment_id AND scanned_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY scanned_at DESC, scan_sequence DESC, scan_id DESC) = 1
