-- How a nightly load changes the size and revenue of each table.
WITH valid_changes AS (
    SELECT DISTINCT * FROM landed_customers
    WHERE changed_at IS NOT NULL AND customer_code IS NOT NULL AND customer_name IS NOT NULL
        AND segment IN ('enterprise', 'mid_market', 'sme', 'marketplace') AND length(country_code) = 2
        AND regexp_full_match(onboarded_date, '\d{4}-\d\d-\d\d') AND year(try_cast(onboarded_date AS DATE)) > 0
),
customers AS (SELECT customer_code FROM dim_customer UNION SELECT customer_code FROM valid_changes),
valid_records AS (
    SELECT l.*, carrier_key, service_key,
        o.facility_key AS origin_facility_key, d.facility_key AS dest_facility_key,
        strftime(shipped_at AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT AS date_key
    FROM landed_shipments l
    JOIN dim_carrier USING (carrier_code)
    JOIN dim_service_level USING (service_code)
    JOIN customers USING (customer_code)
    JOIN dim_facility o ON o.facility_code = origin_code
    JOIN dim_facility d ON d.facility_code = dest_code
    WHERE changed_at IS NOT NULL AND tracking_number IS NOT NULL
        AND shipped_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND shipped_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        AND weight_grams > 0 AND zone_count > 0 AND declared_value >= 0 AND shipping_cost >= 0
        AND status IN ('in_transit', 'delivered', 'delayed', 'lost', 'returned')
        AND (delivered_at IS NULL OR delivered_at >= shipped_at)
),
winners AS (
    SELECT * FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY changed_at DESC, record_id DESC) = 1
),
shipments AS (
    SELECT tracking_number, shipment_id,
        coalesce(w.date_key, f.date_key) AS date_key,
        coalesce(w.origin_facility_key, f.origin_facility_key) AS origin_facility_key,
        coalesce(w.shipping_cost, f.shipping_cost) AS shipping_cost
    FROM fact_shipment f
    FULL JOIN winners w USING (tracking_number)
),
messages AS (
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
valid_messages AS (
    SELECT tracking_number, shipment_id, scan_sequence
    FROM well_formed
    JOIN (SELECT tracking_number, min(shipment_id) AS shipment_id FROM shipments GROUP BY ALL) USING (tracking_number)
    JOIN dim_facility USING (facility_code)
    WHERE scan_type IN ('accepted', 'departed', 'arrived', 'out_for_delivery', 'delivered', 'exception')
        AND scanned_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND scanned_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
),
new_scans AS (
    SELECT DISTINCT tracking_number, scan_sequence
    FROM valid_messages
    ANTI JOIN fact_scan_event USING (shipment_id, scan_sequence)
),
old_rollup AS (
    SELECT DISTINCT facility_key, date_key
    FROM fact_shipment
    JOIN dim_date USING (date_key)
    JOIN dim_facility ON facility_key = origin_facility_key
)
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS rows_before, count(*) AS rows_after,
    (SELECT count(DISTINCT change_id) FROM landed_customers) - (SELECT count(*) FROM valid_changes) AS landed_rejected,
    NULL::DECIMAL(20, 2) AS revenue_after
FROM customers
UNION ALL
SELECT 'fact_shipment', count(shipment_id), count(*),
    (SELECT count(DISTINCT record_id) FROM landed_shipments) - (SELECT count(DISTINCT record_id) FROM valid_records),
    sum(shipping_cost)::DECIMAL(20, 2)
FROM shipments
UNION ALL
SELECT 'fact_scan_event', count(*), count(*) + (SELECT count(*) FROM new_scans),
    (SELECT count(*) FROM messages) - (SELECT count(*) FROM valid_messages), NULL
FROM fact_scan_event
UNION ALL
SELECT 'daily_facility_throughput', (SELECT count(*) FROM old_rollup), count(DISTINCT (facility_key, date_key)), 0,
    sum(shipping_cost)::DECIMAL(20, 2)
FROM shipments
JOIN dim_date USING (date_key)
JOIN dim_facility ON facility_key = origin_facility_key
