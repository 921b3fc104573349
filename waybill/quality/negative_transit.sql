-- The shipments that were delivered before they were shipped.
SELECT shipment_id, tracking_number, shipped_at, delivered_at,
    epoch_us(delivered_at) - epoch_us(shipped_at) AS transit_micros
FROM fact_shipment
WHERE transit_micros < 0
