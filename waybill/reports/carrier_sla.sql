-- Breaches and mean transit of the parcels shipped and delivered in 2025, per quarter and carrier.
WITH delivered AS (
    SELECT year, quarter, carrier_code, epoch_us(delivered_at) - epoch_us(shipped_at) AS transit, sla_hours
    FROM fact_shipment
    JOIN dim_date USING (date_key)
    JOIN dim_carrier USING (carrier_key)
    JOIN dim_service_level USING (service_key)
    WHERE status = 'delivered' AND year(shipped_at AT TIME ZONE 'UTC') = 2025
),
totals AS (
    SELECT year, quarter, carrier_code, count(*) AS shipments,
        count(CASE WHEN transit > sla_hours * 3600000000 THEN 1 END) AS sla_breaches,
        sum(transit) AS micros, count(transit)::HUGEINT * 360000000 AS per_tenth
    FROM delivered
    GROUP BY ALL
)
SELECT year, quarter, carrier_code, shipments, sla_breaches,
    (((2 * 10000 * sla_breaches + shipments) // (2 * shipments)) * 0.01)::DECIMAL(5, 2) AS breach_pct,
    ((sign(micros) * ((2 * abs(micros) + per_tenth) // (2 * per_tenth)))::BIGINT * 0.1)::DECIMAL(12, 1)
        AS avg_transit_hours,
    shipments > 1000 AS reported
FROM totals
