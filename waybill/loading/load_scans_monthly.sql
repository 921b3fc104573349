-- What each declared month holds and refuses after a bulk load of scans.
WITH judged_scans AS (
    SELECT *,
        shipment_id IN (SELECT shipment_id FROM fact_shipment)
        AND facility_key IN (SELECT facility_key FROM dim_facility)
        AND scanned_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND scanned_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
        AND scan_sequence > 0
        AND scan_type IN ('accepted', 'departed', 'arrived', 'out_for_delivery', 'delivered', 'exception') AS valid
    FROM fact_scan_event
),
months AS (
    SELECT (DATE '2023-01-01' + to_months(i::INT))::DATE AS month_start,
        (month_start + INTERVAL 1 MONTH)::DATE AS month_end
    FROM range(39) AS offsets (i)
)
SELECT strftime(month_start, 'fact_scan_event_%Y_%m') AS partition_name, month_start, month_end,
    count(*) FILTER (valid) AS scans,
    count(DISTINCT shipment_id) FILTER (valid) AS parcels,
    count(*) FILTER (valid AND (shipped_at AT TIME ZONE 'UTC')::DATE < month_start) AS trailing_scans,
    count(*) FILTER (NOT valid) AS rejected
FROM months
LEFT JOIN judged_scans ON month_start = date_trunc('month', scanned_at AT TIME ZONE 'UTC')::DATE
LEFT JOIN fact_shipment USING (shipment_id)
GROUP BY month_start, month_end
