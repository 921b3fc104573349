-- The merchant dimension after merging the landed changes. The keys of new merchants are free, and null here.
WITH valid_changes AS (
    SELECT DISTINCT * FROM landed_customers
    WHERE changed_at IS NOT NULL AND customer_code IS NOT NULL AND customer_name IS NOT NULL
        AND segment IN ('enterprise', 'mid_market', 'sme', 'marketplace') AND length(country_code) = 2
        AND regexp_full_match(onboarded_date, '\d{4}-\d\d-\d\d') AND year(try_cast(onboarded_date AS DATE)) > 0
),
winners AS (
    SELECT customer_code, customer_name, segment, country_code, try_cast(onboarded_date AS DATE) AS onboarded_date
    FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT customer_code, customer_key, w.customer_name, w.segment, w.country_code, w.onboarded_date,
    CASE
        WHEN customer_key IS NULL THEN 'inserted'
        WHEN (w.customer_name, w.segment, w.country_code, w.onboarded_date)
            = (d.customer_name, d.segment, d.country_code, d.onboarded_date) THEN 'kept'
        ELSE 'updated'
    END AS action
FROM winners w
LEFT JOIN dim_customer d USING (customer_code)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM dim_customer ANTI JOIN winners USING (customer_code)
