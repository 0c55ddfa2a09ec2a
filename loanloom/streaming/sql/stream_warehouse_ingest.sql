SELECT application_id, customer_id, application_date, monthly_income, requested_amount, approved, approved_amount,
       default_90d, fraud_confirmed, batch_id, ingested_at AS raw_ingested_at, versions
FROM {{current_versions}}
