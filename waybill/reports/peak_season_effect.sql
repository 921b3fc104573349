-- Volume per facility-day and delay rate of each origin region, in peak season and outside it.
WITH seasons AS (
    SELECT region, is_peak_season, count(*) AS parcels, count(DISTINCT (facility_key, date_key)) AS facility_days,
        (2 * parcels + facility_days) // (2 * facility_days) AS daily,
        (((20000 * count(CASE WHEN status = 'delayed' THEN 1 END) + parcels) // (2 * parcels)) * 0.01)::DECIMAL(5, 2)
            AS delay_pct
    FROM fact_shipment
    JOIN dim_date USING (date_key)
    JOIN dim_facility ON facility_key = origin_facility_key
    GROUP BY region, is_peak_season
)
SELECT region, p.daily AS avg_daily_peak, n.daily AS avg_daily_normal,
    (((200 * p.parcels * n.facility_days + n.parcels * p.facility_days) // (2 * n.parcels * p.facility_days))
        * 0.01)::DECIMAL(12, 2) AS peak_multiplier,
    p.delay_pct AS peak_delay_pct, n.delay_pct AS normal_delay_pct
FROM (SELECT * FROM seasons WHERE is_peak_season) p
FULL JOIN (SELECT * FROM seasons WHERE NOT is_peak_season) n USING (region)
