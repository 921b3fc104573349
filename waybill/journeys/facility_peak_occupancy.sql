-- The most parcels that were inside each facility at once, and when that first was.
WITH stays AS (
    SELECT facility_key, scanned_at AS began, lead(scanned_at) OVER journey AS ended
    FROM fact_scan_event
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY scan_sequence, scan_id)
    QUALIFY scan_type IN ('accepted', 'arrived') AND ended > began
),
events (facility_key, moment, change) AS (
    SELECT facility_key, began, 1 FROM stays UNION ALL SELECT facility_key, ended, -1 FROM stays
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY facility_key ORDER BY moment) AS inside FROM events)
SELECT facility_code, count(*) FILTER (change = 1) AS stays, coalesce(max(inside), 0)::BIGINT AS peak_parcels,
    first(moment ORDER BY inside DESC, moment) AS peak_at
FROM dim_facility
LEFT JOIN levels USING (facility_key)
GROUP BY facility_code
