-- The days after the calendar's last, up to the end of 2026.
WITH added AS (
    SELECT unnest(generate_series(max(full_date) + 1, DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d FROM dim_date
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date, year(d)::SMALLINT AS year,
    quarter(d)::SMALLINT AS quarter, month(d)::SMALLINT AS month, rpad(monthname(d), 9, ' ') AS month_name,
    day(d)::SMALLINT AS day_of_month, dayofweek(d)::SMALLINT AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name,
    weekofyear(d)::SMALLINT AS week_of_year, isodow(d) > 5 AS is_weekend, month(d) > 10 AS is_peak_season
FROM added
