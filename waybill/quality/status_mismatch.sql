-- The shipments whose status contradicts their delivery time.
SELECT shipment_id, tracking_number, status, shipped_at, delivered_at,
    status || CASE WHEN delivered_at IS NULL THEN '_without_time' ELSE '_with_time' END AS problem
FROM fact_shipment
WHERE problem IN ('delivered_without_time', 'in_transit_with_time')
