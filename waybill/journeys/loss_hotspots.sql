-- The parcels that each facility handled, and the lost ones that were last scanned there.
WITH scans AS (
    SELECT shipment_id, facility_key, declared_value,
        status = 'lost' AND row_number() OVER (PARTITION BY shipment_id ORDER BY scan_sequence DESC, scan_id DESC) = 1
            AS last_of_lost
    FROM fact_scan_event
    JOIN fact_shipment USING (shipment_id)
)
SELECT facility_code, count(DISTINCT shipment_id) AS parcels_handled, count(*) FILTER (last_of_lost) AS lost_here,
    coalesce(sum(declared_value) FILTER (last_of_lost), 0)::DECIMAL(22, 2) AS value_lost,
    1000 * lost_here / nullif(parcels_handled, 0) AS lost_per_thousand
FROM dim_facility
LEFT JOIN scans USING (facility_key)
GROUP BY facility_code
