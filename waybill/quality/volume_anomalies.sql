-- The days on which a carrier's volume is far from that of the 28 days before.
WITH volumes AS (
    SELECT carrier_code, full_date, if(is_weekend, 35, 100) * if(is_peak_season, 2, 1) AS weight,
        count(shipment_id) AS shipments
    FROM (SELECT carrier_key, carrier_code, unnest((SELECT list(date_key) FROM dim_date)) AS date_key FROM dim_carrier)
    JOIN dim_date USING (date_key)
    LEFT JOIN fact_shipment USING (carrier_key, date_key)
    GROUP BY ALL
),
compared AS (
    SELECT today.carrier_code, today.full_date, today.shipments,
        sum(past.shipments) * today.weight / sum(past.weight) AS expected_shipments
    FROM volumes today
    JOIN volumes past ON past.carrier_code = today.carrier_code AND today.full_date - past.full_date BETWEEN 1 AND 28
    GROUP BY today.carrier_code, today.full_date, today.shipments, today.weight
    HAVING count(*) = 28
)
SELECT carrier_code, full_date, if(shipments < expected_shipments, 'drop', 'surge') AS anomaly,
    shipments, expected_shipments, 2 * (sqrt(shipments) - sqrt(expected_shipments)) AS deviations
FROM compared
WHERE greatest(shipments, expected_shipments) > 1.5 * least(shipments, expected_shipments) AND abs(deviations) > 4
