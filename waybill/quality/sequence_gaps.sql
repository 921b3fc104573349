-- The parcels whose sorted sequence numbers are not exactly 1..n.
SELECT shipment_id, len(numbers) AS scans, numbers[1] AS lowest, numbers[-1] AS highest,
    len(list_distinct(numbers)) AS distinct_numbers, lowest != 1 OR highest != scans AS fails_basic_check
FROM (SELECT shipment_id, list_sort(list(scan_sequence)) AS numbers FROM fact_scan_event GROUP BY shipment_id)
WHERE numbers != generate_series(1, len(numbers))
