-- The shipments whose date key is not the UTC day on which they shipped.
SELECT shipment_id, shipped_at, date_key,
    strftime(shipped_at AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT AS expected_date_key,
    date_key // 100 != expected_date_key // 100 AS wrong_month
FROM fact_shipment
WHERE date_key != expected_date_key
