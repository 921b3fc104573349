-- How long after their own time the rows of the two feeds arrive, per day.
WITH messages AS (
    SELECT message_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS body, count(*) AS copies
    FROM landed_scans
    GROUP BY ALL
),
arrivals AS (
    SELECT 'landed_shipments' AS feed, landed_at AS arrived_at, count(*) AS copies, changed_at AS happened_at
    FROM landed_shipments
    GROUP BY record_id, landed_at, changed_at
    UNION ALL
    SELECT 'landed_scans', received_at, copies,
        CASE WHEN json_type(body, '$.tracking_number') = 'VARCHAR'
            AND json_type(body, '$.facility_code') = 'VARCHAR'
            AND json_type(body, '$.scan_type') = 'VARCHAR'
            AND json_type(body, '$.scan_sequence') IN ('BIGINT', 'UBIGINT')
            AND try_cast(body ->> '$.scan_sequence' AS SMALLINT) > 0
            AND regexp_full_match(
                body ->> '$.scanned_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(body ->> '$.scanned_at' AS TIMESTAMPTZ) END
    FROM messages
)
SELECT feed, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day,
    count(*) AS arrivals, sum(copies - 1)::BIGINT AS repeats, count(*) - count(hours) AS untimed,
    count(*) FILTER (hours < 0) AS early, count(*) FILTER (hours > 24) AS late,
    quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.99) AS p99_hours, max(hours) AS maximum_hours
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(happened_at)) / 3600000000 AS hours FROM arrivals)
GROUP BY ALL
