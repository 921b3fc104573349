-- The nominal scans of every shipment: scan k of n.
WITH steps AS (
    SELECT *, least(greatest(zone_count::INT + 2, 3), 21) AS n, unnest(generate_series(1, n)) AS k,
        coalesce(epoch_us(delivered_at) - epoch_us(shipped_at), 48 * 3600000000)::HUGEINT AS span
    FROM fact_shipment
)
SELECT shipment_id, k::SMALLINT AS scan_sequence,
    shipped_at + to_microseconds((sign(span) * ((2 * abs(span) * (k - 1) + n - 1) // (2 * (n - 1))))::BIGINT)
        AS planned_at,
    CASE k WHEN 1 THEN origin_facility_key WHEN n THEN dest_facility_key END AS facility_key,
    CASE k
        WHEN 1 THEN 'accepted'
        WHEN n THEN if(status = 'delivered', 'delivered', 'exception')
        WHEN n - 1 THEN 'out_for_delivery'
        ELSE ['departed', 'arrived'][1 + k % 2]
    END AS scan_type
FROM steps
