SELECT application_id, application_date, age, monthly_income, requested_amount, approved, default_90d,
       source_file, staging_loaded_at
FROM staged_applications
ORDER BY application_date, application_id
LIMIT 10
