-- The activity of each merchant cohort in each quarter since its onboarding.
WITH merchants AS (
    SELECT customer_key, segment, date_trunc('quarter', onboarded_date)::DATE AS cohort_quarter,
        count(*) OVER (PARTITION BY segment, date_trunc('quarter', onboarded_date)) AS cohort_size
    FROM dim_customer
)
SELECT segment, cohort_quarter,
    (4 * (year(shipped) - year(cohort_quarter)) + quarter(shipped) - quarter(cohort_quarter))::INT AS age_quarters,
    cohort_size, count(DISTINCT customer_key) AS active_merchants, count(*) AS shipments,
    sum(shipping_cost)::DECIMAL(20, 2) AS spend, active_merchants / cohort_size AS retention
FROM (SELECT *, shipped_at AT TIME ZONE 'UTC' AS shipped FROM fact_shipment)
JOIN merchants USING (customer_key)
WHERE shipped >= cohort_quarter
GROUP BY segment, cohort_quarter, age_quarters, cohort_size
