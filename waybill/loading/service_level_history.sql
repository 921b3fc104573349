-- Every transit time that each product has promised, with its period of validity.
WITH entries AS (
    SELECT * FROM sla_changes
    WHERE effective_at IS NOT NULL AND sla_hours > 0
    QUALIFY change_id = max(change_id) OVER (PARTITION BY service_code, effective_at)
),
openings AS (
    SELECT * FROM entries
    QUALIFY sla_hours IS DISTINCT FROM lag(sla_hours) OVER (PARTITION BY service_code ORDER BY effective_at)
)
SELECT service_code, (row_number() OVER life)::INT AS version, service_key,
    coalesce(o.sla_hours, s.sla_hours) AS sla_hours, effective_at AS valid_from,
    lead(effective_at) OVER life AS valid_to
FROM dim_service_level s
LEFT JOIN openings o USING (service_code)
WINDOW life AS (PARTITION BY service_code ORDER BY effective_at)
