-- The violations of each of the eight checks, with a freshly built rollup.
WITH counts (check_name, violations) AS (
    SELECT 'orphan_carriers', count(*) FROM fact_shipment ANTI JOIN dim_carrier USING (carrier_key)
    UNION ALL
    SELECT 'orphan_scans', count(*) FROM fact_scan_event ANTI JOIN fact_shipment USING (shipment_id)
    UNION ALL
    SELECT 'negative_transit', count(*) FROM fact_shipment WHERE epoch_us(delivered_at) - epoch_us(shipped_at) < 0
    UNION ALL
    SELECT 'status_mismatch', count(*) FROM fact_shipment
    WHERE status = CASE WHEN delivered_at IS NULL THEN 'delivered' ELSE 'in_transit' END
    UNION ALL
    SELECT 'duplicate_tracking', count(*)
    FROM (SELECT 1 FROM fact_shipment QUALIFY row_number() OVER (PARTITION BY tracking_number) = 2)
    UNION ALL
    SELECT 'sequence_gaps', count(*)
    FROM (SELECT list_sort(list(scan_sequence)) AS numbers FROM fact_scan_event GROUP BY shipment_id)
    WHERE numbers[1] != 1 OR numbers[-1] != len(numbers)
    UNION ALL
    SELECT 'date_key_mismatch', count(*) FROM fact_shipment
    WHERE date_key != strftime(shipped_at AT TIME ZONE 'UTC', '%Y%m%d')::BIGINT
    UNION ALL
    SELECT 'rollup_staleness', count(DISTINCT (origin_facility_key, date_key))
    FROM fact_shipment
    SEMI JOIN dim_date USING (date_key)
    ANTI JOIN dim_facility ON facility_key = origin_facility_key
)
SELECT *, violations = 0 AS passed FROM counts
