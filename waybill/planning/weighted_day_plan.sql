-- Each day's weight, its place among all units of weight, and its actual and planned shipments.
WITH days AS (
    SELECT full_date, if(is_weekend, 35, 100) * if(is_peak_season, 2, 1) AS weight, count(shipment_id) AS shipments
    FROM dim_date
    LEFT JOIN fact_shipment USING (date_key)
    GROUP BY ALL
)
SELECT full_date, weight,
    (SELECT coalesce(sum(weight), 0) + 1 FROM days e WHERE e.full_date < d.full_date)::BIGINT AS pool_first,
    (SELECT sum(weight) FROM days e WHERE e.full_date <= d.full_date)::BIGINT AS pool_last,
    shipments, weight * (SELECT sum(shipments) / sum(weight) FROM days) AS planned_shipments
FROM days d
