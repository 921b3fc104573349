-- The outcome of each scanner message, with the scan that it adds.
WITH messages AS (
    SELECT DISTINCT message_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS body FROM landed_scans
),
well_formed AS (
    SELECT message_id, received_at, body,
        body ->> '$.tracking_number' AS tracking_number,
        try_cast(body ->> '$.scanned_at' AS TIMESTAMPTZ) AS scanned_at,
        body ->> '$.facility_code' AS facility_code,
        body ->> '$.scan_type' AS scan_type,
        try_cast(body ->> '$.scan_sequence' AS SMALLINT) AS scan_sequence
    FROM messages
    WHERE json_type(body, '$.tracking_number') = 'VARCHAR'
        AND json_type(body, '$.facility_code') = 'VARCHAR'
        AND json_type(body, '$.scan_type') = 'VARCHAR'
        AND json_type(body, '$.scan_sequence') IN ('BIGINT', 'UBIGINT') AND scan_sequence > 0
        AND regexp_full_match(
            body ->> '$.scanned_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        AND scanned_at IS NOT NULL
),
resolved AS (
    SELECT message_id, m.received_at, shipment_id, scanned_at, facility_key, scan_type, scan_sequence,
        CASE
            WHEN scanned_at IS NULL THEN 'malformed'
            WHEN facility_key IS NULL
                OR scan_type NOT IN ('accepted', 'departed', 'arrived', 'out_for_delivery', 'delivered', 'exception')
                OR scanned_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
                OR scanned_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'invalid'
            WHEN shipment_id IS NULL THEN 'unknown_parcel'
            WHEN filled THEN 'already_stored'
        END AS obstacle
    FROM messages m
    LEFT JOIN well_formed USING (message_id)
    LEFT JOIN dim_facility USING (facility_code)
    LEFT JOIN (SELECT tracking_number, min(shipment_id) AS shipment_id FROM fact_shipment GROUP BY ALL)
        USING (tracking_number)
    LEFT JOIN (SELECT DISTINCT shipment_id, scan_sequence, true AS filled FROM fact_scan_event)
        USING (shipment_id, scan_sequence)
),
appended AS (
    SELECT * FROM resolved
    WHERE obstacle IS NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id, scan_sequence ORDER BY received_at, message_id) = 1
)
SELECT message_id, coalesce(r.obstacle, CASE WHEN a.shipment_id IS NULL THEN 'repeat' ELSE 'appended' END) AS outcome,
    a.shipment_id, a.scanned_at, a.facility_key, a.scan_type, a.scan_sequence
FROM resolved r
LEFT JOIN appended a USING (message_id)
