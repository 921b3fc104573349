-- Each missing or unfitting value of a landed merchant change.
WITH checked (change_id, column_name, raw_value, fits, misfit) AS (
    SELECT change_id, 'changed_at', changed_at::VARCHAR, true, NULL FROM landed_customers
    UNION SELECT change_id, 'customer_code', customer_code, true, NULL FROM landed_customers
    UNION SELECT change_id, 'customer_name', customer_name, true, NULL FROM landed_customers
    UNION SELECT change_id, 'country_code', country_code, length(country_code) = 2, 'bad_type' FROM landed_customers
    UNION
    SELECT change_id, 'segment', segment, segment IN ('enterprise', 'mid_market', 'sme', 'marketplace'), 'bad_value'
    FROM landed_customers
    UNION
    SELECT change_id, 'onboarded_date', onboarded_date,
        regexp_full_match(onboarded_date, '\d{4}-\d\d-\d\d') AND year(try_cast(onboarded_date AS DATE)) > 0, 'bad_type'
    FROM landed_customers
)
SELECT change_id, column_name, CASE WHEN raw_value IS NULL THEN 'missing' ELSE misfit END AS problem, raw_value
FROM checked
WHERE raw_value IS NULL OR fits IS NOT TRUE
