-- Each carrier's late deliveries among the parcels shipped in the third quarter of 2025.
SELECT carrier_code, count(*) AS breaches
FROM fact_shipment
NATURAL JOIN dim_carrier
NATURAL JOIN dim_service_level
WHERE date_trunc('quarter', shipped_at AT TIME ZONE 'UTC') = DATE '2025-07-01'
    AND epoch_us(delivered_at) - epoch_us(shipped_at) > sla_hours * 3600000000
GROUP BY carrier_code
