SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, unnest(attributes)
FROM (
    SELECT * FROM {{customer_days}}
    QUALIFY application_date = max(application_date) OVER (PARTITION BY customer_id)
)
