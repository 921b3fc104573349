-- The shipments that take their missing delivery time from a scan.
SELECT shipment_id, tracking_number, s.status AS former_status,
    if(s.status = 'delayed', 'delayed', 'delivered') AS status, shipped_at, min(scanned_at) AS delivered_at
FROM fact_shipment s
JOIN fact_scan_event USING (shipment_id)
WHERE s.delivered_at IS NULL AND s.status IN ('in_transit', 'delayed', 'delivered')
    AND scan_type = 'delivered' AND scanned_at >= shipped_at
GROUP BY ALL
