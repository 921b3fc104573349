-- Each carrier's open and overdue parcels at the midnight that ends each day.
WITH midnights AS (SELECT full_date, epoch_us((full_date + 1)::TIMESTAMP) AS midnight FROM dim_date),
parcels AS (
    SELECT carrier_key, declared_value, sla_hours, epoch_us(shipped_at) AS opened,
        coalesce(epoch_us(delivered_at), 9223372036854775807) AS closed
    FROM fact_shipment
    JOIN dim_service_level USING (service_key)
    WHERE delivered_at IS NOT NULL OR status IN ('in_transit', 'delayed')
),
backlog AS (
    SELECT carrier_key, full_date, count(*) AS parcels, sum(declared_value) AS worth,
        count(*) FILTER (midnight - opened > sla_hours * 3600000000) AS overdue
    FROM parcels
    JOIN midnights ON opened < midnight AND closed >= midnight
    GROUP BY ALL
)
SELECT carrier_code, full_date, coalesce(parcels, 0) AS open_parcels, coalesce(overdue, 0) AS overdue_parcels,
    coalesce(worth, 0)::DECIMAL(22, 2) AS open_value
FROM (SELECT carrier_key, carrier_code, unnest(ARRAY(SELECT full_date FROM dim_date)) AS full_date FROM dim_carrier)
LEFT JOIN backlog USING (carrier_key, full_date)
