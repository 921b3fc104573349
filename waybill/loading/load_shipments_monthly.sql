-- What each declared month holds and refuses after a bulk load of shipments.
WITH judged_shipments AS (
    SELECT *,
        date_key IN (SELECT date_key FROM dim_date)
        AND carrier_key IN (SELECT carrier_key FROM dim_carrier)
        AND origin_facility_key IN (SELECT facility_key FROM dim_facility)
        AND dest_facility_key IN (SELECT facility_key FROM dim_facility)
        AND service_key IN (SELECT service_key FROM dim_service_level)
        AND customer_key IN (SELECT customer_key FROM dim_customer)
        AND shipped_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND shipped_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        AND weight_grams > 0 AND zone_count > 0 AND declared_value >= 0 AND shipping_cost >= 0
        AND status IN ('in_transit', 'delivered', 'delayed', 'lost', 'returned')
        AND (delivered_at IS NULL OR delivered_at >= shipped_at) AS valid
    FROM fact_shipment
),
months AS (
    SELECT (DATE '2023-01-01' + to_months(i::INT))::DATE AS month_start,
        (month_start + INTERVAL 1 MONTH)::DATE AS month_end
    FROM range(36) AS offsets (i)
)
SELECT strftime(month_start, 'fact_shipment_%Y_%m') AS partition_name, month_start, month_end,
    count(*) FILTER (valid) AS shipments,
    (sum(shipping_cost) FILTER (valid))::DECIMAL(20, 2) AS revenue,
    min(shipped_at) FILTER (valid) AS first_shipped_at,
    max(shipped_at) FILTER (valid) AS last_shipped_at,
    count(*) FILTER (NOT valid) AS rejected
FROM months
LEFT JOIN judged_shipments ON month_start = date_trunc('month', shipped_at AT TIME ZONE 'UTC')::DATE
GROUP BY month_start, month_end
