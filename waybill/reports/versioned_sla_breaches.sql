-- Breaches per product and month, by the promise at shipping time and by today's.
WITH verdicts AS (
    SELECT service_code, date_trunc('month', shipped_at AT TIME ZONE 'UTC')::DATE AS month,
        epoch_us(delivered_at) - epoch_us(shipped_at) > sla_hours * 3600000000 AS today,
        epoch_us(delivered_at) - epoch_us(shipped_at) > 3600000000 * coalesce((
            SELECT arg_max(c.sla_hours, (effective_at, change_id)) FROM sla_changes c
            WHERE c.service_code = s.service_code AND c.sla_hours > 0 AND effective_at <= shipped_at
        ), sla_hours) AS back_then
    FROM fact_shipment
    JOIN dim_service_level s USING (service_key)
    WHERE delivered_at IS NOT NULL
)
SELECT service_code, month, count(*) AS shipments, count(*) FILTER (back_then) AS breaches_then,
    count(*) FILTER (today) AS breaches_today, count(*) FILTER (back_then != today) AS verdicts_changed
FROM verdicts
GROUP BY ALL
