-- The parcels that visit some facility at least three times.
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY scan_sequence, scan_id) AS step,
        step - row_number() OVER (PARTITION BY shipment_id, facility_key ORDER BY scan_sequence, scan_id) AS visit
    FROM fact_scan_event
),
places AS (
    SELECT shipment_id, facility_key, count(DISTINCT visit) AS loop_visits, min(step) AS first_step,
        epoch_us(max(scanned_at)) - epoch_us(min(scanned_at)) AS loop_micros
    FROM steps
    GROUP BY ALL
)
SELECT shipment_id, (sum(loop_visits) OVER parcel)::BIGINT AS visits, count(*) OVER parcel AS facilities,
    facility_key AS loop_facility_key, loop_visits, loop_micros
FROM places
WINDOW parcel AS (PARTITION BY shipment_id)
QUALIFY loop_visits >= 3 AND row_number() OVER (PARTITION BY shipment_id ORDER BY loop_visits DESC, first_step) = 1
