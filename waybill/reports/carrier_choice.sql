-- The active carriers of each corridor and product, by the on-time rate that their record supports.
WITH records AS (
    SELECT origin.region AS origin_region, dest.region AS dest_region, service_code, carrier_code, count(*) AS parcels,
        count(*) FILTER (
            status != 'lost' AND epoch_us(delivered_at) - epoch_us(shipped_at) <= sla_hours * 3600000000) AS on_time,
        sum(shipping_cost)::DOUBLE / count(*) AS mean_cost
    FROM fact_shipment
    JOIN dim_facility origin ON origin.facility_key = origin_facility_key
    JOIN dim_facility dest ON dest.facility_key = dest_facility_key
    JOIN dim_service_level USING (service_key)
    JOIN dim_carrier USING (carrier_key)
    WHERE is_active AND (status = 'lost' OR delivered_at >= shipped_at)
    GROUP BY ALL
),
bounded AS (
    SELECT *, (on_time + 2 - 2 * sqrt(on_time * (1 - on_time / parcels) + 1)) / (parcels + 4) AS assured_rate
    FROM records
)
SELECT *, rank() OVER (PARTITION BY origin_region, dest_region, service_code ORDER BY assured_rate DESC)::INT AS choice
FROM bounded
