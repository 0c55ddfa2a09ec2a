SELECT application_id, application_date, customer_id, uf, channel, requested_amount, approved, default_90d,
       fraud_confirmed
FROM fact_applications NATURAL JOIN dim_customer NATURAL JOIN dim_location NATURAL JOIN dim_channel
ORDER BY application_date NULLS LAST, application_id, application_key
LIMIT 10
