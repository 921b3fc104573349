-- Rows, nulls, distinct values and extremes of every column of both facts.
SELECT 'fact_shipment' AS table_name, column_name, unnest(figures)
FROM (
    SELECT
        {
            row_count: count(*), null_count: count(*) - count(COLUMNS('_at$')),
            distinct_count: count(DISTINCT COLUMNS('_at$')),
            min_value: strftime(min(COLUMNS('_at$')) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
            max_value: strftime(max(COLUMNS('_at$')) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')
        },
        {
            row_count: count(*), null_count: count(*) - count(COLUMNS(* EXCLUDE (shipped_at, delivered_at))),
            distinct_count: count(DISTINCT COLUMNS(* EXCLUDE (shipped_at, delivered_at))),
            min_value: min(COLUMNS(* EXCLUDE (shipped_at, delivered_at)))::VARCHAR,
            max_value: max(COLUMNS(* EXCLUDE (shipped_at, delivered_at)))::VARCHAR
        }
    FROM fact_shipment
) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_scan_event' AS table_name, column_name, unnest(figures)
FROM (
    SELECT
        {
            row_count: count(*), null_count: count(*) - count(COLUMNS('_at$')),
            distinct_count: count(DISTINCT COLUMNS('_at$')),
            min_value: strftime(min(COLUMNS('_at$')) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
            max_value: strftime(max(COLUMNS('_at$')) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')
        },
        {
            row_count: count(*), null_count: count(*) - count(COLUMNS(* EXCLUDE (scanned_at))),
            distinct_count: count(DISTINCT COLUMNS(* EXCLUDE (scanned_at))),
            min_value: min(COLUMNS(* EXCLUDE (scanned_at)))::VARCHAR,
            max_value: max(COLUMNS(* EXCLUDE (scanned_at)))::VARCHAR
        }
    FROM fact_scan_event
) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
