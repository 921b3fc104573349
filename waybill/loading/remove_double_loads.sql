-- What each tracking number loses when repeated shipments and scans are removed.
WITH parcels AS (
    SELECT tracking_number, min(shipment_id) AS kept_shipment_id, count(*) - 1 AS shipments_removed,
        (sum(shipping_cost) - arg_min(shipping_cost, shipment_id))::DECIMAL(20, 2) AS revenue_removed
    FROM fact_shipment
    GROUP BY tracking_number
),
scans AS (
    SELECT tracking_number, count(*) AS loaded,
        count(DISTINCT (scanned_at, facility_key, scan_type, scan_sequence)) AS different
    FROM fact_scan_event
    JOIN fact_shipment USING (shipment_id)
    GROUP BY tracking_number
)
SELECT parcels.*, coalesce(different, 0) AS scans_kept, coalesce(loaded - different, 0) AS scans_removed
FROM parcels
LEFT JOIN scans USING (tracking_number)
WHERE shipments_removed > 0 OR loaded > different
