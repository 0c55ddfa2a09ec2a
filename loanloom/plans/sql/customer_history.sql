WITH starts AS (
    SELECT * FROM {{customer_days}}
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY application_date)
)
SELECT customer_id, row_number() OVER by_day::INT AS version_no, application_date AS valid_from,
       lead(application_date) OVER by_day AS valid_to, valid_to IS NULL AS is_current, attributes.*
FROM starts
WINDOW by_day AS (PARTITION BY customer_id ORDER BY application_date)
