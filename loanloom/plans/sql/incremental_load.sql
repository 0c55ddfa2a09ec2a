SELECT application_id, customer_id, application_date, uf, channel, bureau_inquiries_90d, email_age_months,
       requested_amount, approved, approved_amount, default_90d, fraud_confirmed
FROM {{current_versions}}
