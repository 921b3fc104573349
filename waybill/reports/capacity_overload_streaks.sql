-- Each run of days on which a facility shipped at least its capacity.
WITH full_days AS (
    SELECT facility_code, capacity_per_day, full_date, count(*) AS parcels,
        full_date - 1 IS DISTINCT FROM lag(full_date) OVER (PARTITION BY facility_code ORDER BY full_date) AS starts_run
    FROM fact_shipment
    JOIN dim_date USING (date_key)
    JOIN dim_facility ON facility_key = origin_facility_key
    GROUP BY facility_code, capacity_per_day, full_date
    HAVING count(*) >= capacity_per_day
),
runs AS (SELECT *, count_if(starts_run) OVER (PARTITION BY facility_code ORDER BY full_date) AS run FROM full_days)
SELECT facility_code, min(full_date) AS first_day, max(full_date) AS last_day, count(*)::INT AS days,
    sum(parcels)::BIGINT AS shipments, shipments - count(*) * capacity_per_day AS excess_shipments,
    max(parcels) AS peak_shipments
FROM runs
GROUP BY facility_code, capacity_per_day, run
