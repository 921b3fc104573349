-- Every version of every merchant, with its period of validity.
WITH valid_changes AS (
    SELECT DISTINCT * FROM landed_customers
    WHERE changed_at IS NOT NULL AND customer_code IS NOT NULL AND customer_name IS NOT NULL
        AND segment IN ('enterprise', 'mid_market', 'sme', 'marketplace') AND length(country_code) = 2
        AND regexp_full_match(onboarded_date, '\d{4}-\d\d-\d\d') AND year(try_cast(onboarded_date AS DATE)) > 0
),
states AS (
    SELECT customer_code, changed_at AS valid_from, customer_name, segment, country_code
    FROM valid_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_code, changed_at)
    UNION ALL
    SELECT customer_code, NULL, customer_name, segment, country_code FROM dim_customer
),
openings AS (
    SELECT * FROM states
    QUALIFY [customer_name, segment, country_code] IS DISTINCT FROM
        lag([customer_name, segment, country_code]) OVER (PARTITION BY customer_code ORDER BY valid_from NULLS FIRST)
)
SELECT customer_code, (row_number() OVER life)::INT AS version, customer_name, segment, country_code, valid_from,
    lead(valid_from) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW life AS (PARTITION BY customer_code ORDER BY valid_from NULLS FIRST)
