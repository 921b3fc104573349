-- Each origin region's shipments in every week of the calendar, beside those of 52 weeks before.
WITH shipped AS (
    SELECT region, date_trunc('week', full_date)::DATE AS week_start, shipment_id, is_weekend, is_express
    FROM fact_shipment
    JOIN dim_date USING (date_key)
    JOIN dim_facility ON facility_key = origin_facility_key
    JOIN dim_service_level USING (service_key)
),
region_weeks AS (
    SELECT DISTINCT region, unnest(ARRAY(SELECT date_trunc('week', full_date)::DATE FROM dim_date)) AS week_start
    FROM dim_facility
),
weeks AS (
    SELECT region, week_start, count(shipment_id) AS shipments, count(*) FILTER (is_weekend) AS weekend_shipments,
        count(*) FILTER (is_express) AS express_shipments
    FROM region_weeks
    LEFT JOIN shipped USING (region, week_start)
    GROUP BY ALL
)
SELECT w.*, y.shipments AS year_ago_shipments, (w.shipments - y.shipments) / nullif(y.shipments, 0) AS growth
FROM weeks w
LEFT JOIN weeks y ON y.region = w.region AND y.week_start = w.week_start - 364
