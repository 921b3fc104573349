-- Each carrier's monthly volume in 2024 and 2025, compared with its two rows before.
WITH volumes AS (
    SELECT carrier_code, date_trunc('month', shipped_at AT TIME ZONE 'UTC')::DATE AS month, count(*) AS shipments
    FROM fact_shipment
    JOIN dim_carrier USING (carrier_key)
    WHERE year(month) IN (2024, 2025)
    GROUP BY ALL
),
recent AS (
    SELECT *, list(shipments) OVER (PARTITION BY carrier_code ORDER BY month ROWS 2 PRECEDING) AS latest FROM volumes
)
SELECT carrier_code, month, shipments, latest[-2] AS prev_month, shipments - prev_month AS change,
    (sign(change) * ((2000 * abs(change) + prev_month) // (2 * prev_month)) * 0.1)::DECIMAL(18, 1) AS pct_change,
    ((2 * list_sum(latest) + len(latest)) // (2 * len(latest)))::BIGINT AS rolling_3mo_avg
FROM recent
