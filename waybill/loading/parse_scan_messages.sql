-- Each scanner message, with its members if it is well-formed.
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
)
SELECT message_id, m.received_at, w.body IS NOT NULL AS well_formed,
    tracking_number, scanned_at, facility_code, scan_type, scan_sequence,
    CASE WHEN json_type(w.body, '$.device.unit') = 'VARCHAR' THEN w.body ->> '$.device.unit' END AS device_unit,
    CASE WHEN json_type(w.body, '$.remark') = 'VARCHAR' THEN w.body ->> '$.remark' END AS remark
FROM messages m
LEFT JOIN well_formed w USING (message_id)
