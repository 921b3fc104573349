-- Each way in which a shipment and its scans disagree.
WITH scans AS (SELECT * FROM fact_shipment JOIN fact_scan_event USING (shipment_id))
SELECT shipment_id, 'no_scans' AS problem, 0::BIGINT AS offending_scans
FROM fact_shipment ANTI JOIN fact_scan_event USING (shipment_id)
UNION ALL
SELECT shipment_id, 'no_delivery_scan', 0 FROM scans
WHERE status = 'delivered' GROUP BY shipment_id HAVING bool_and(scan_type != 'delivered')
UNION ALL
SELECT shipment_id, 'wrong_origin', count(*) FROM scans
WHERE scan_type = 'accepted' AND facility_key != origin_facility_key GROUP BY shipment_id
UNION ALL
SELECT shipment_id, 'wrong_destination', count(*) FROM scans
WHERE scan_type = 'delivered' AND facility_key != dest_facility_key GROUP BY shipment_id
UNION ALL
SELECT shipment_id, 'before_shipping', count(*) FROM scans WHERE scanned_at < shipped_at GROUP BY shipment_id
UNION ALL
SELECT shipment_id, 'after_delivery', count(*) FROM scans WHERE scanned_at > delivered_at GROUP BY shipment_id
