-- Each parcel's furthest scan, with tallies of all its scans.
SELECT shipment_id, scan_sequence, scan_type, facility_key, scanned_at, count(*) OVER parcel AS scans,
    count(*) FILTER (scan_type = 'exception') OVER parcel AS exceptions,
    bool_or(scan_type = 'delivered') OVER parcel AS ever_delivered
FROM fact_scan_event
WINDOW parcel AS (PARTITION BY shipment_id)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY scan_sequence DESC, scan_id DESC) = 1
