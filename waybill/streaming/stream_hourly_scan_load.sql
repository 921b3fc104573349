-- Scans, exceptions and late messages per facility and hour.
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
SELECT facility_code, date_trunc('hour', scanned_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) FILTER (NOT late) AS scans, count(*) FILTER (NOT late AND scan_type = 'exception') AS exceptions,
    count(*) FILTER (late) AS late_messages
FROM (SELECT *, epoch_us(received_at) - epoch_us(scanned_at) > 24 * 3600000000 AS late FROM well_formed)
GROUP BY ALL
