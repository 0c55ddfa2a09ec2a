-- Raw rows with the 42 fields typed, and each row as it was landed.
WITH bare AS (
    SELECT r AS landed, source_file, ingested_at, batch_id,
           nullif(trim(COLUMNS(* EXCLUDE (source_file, ingested_at, batch_id)), ' '), '')
    FROM raw_applications r
),
readable AS (
    SELECT landed, source_file, ingested_at, batch_id, application_id, customer_id,
           upper(COLUMNS(['uf', 'gender', 'risk_band'])),
           lower(COLUMNS(['channel', 'education', 'employment_type', 'marital_status', 'housing_status',
                          'loan_purpose'])),
           TRY_CAST(regexp_extract(application_date, '^[ \t\r\n]*(\d{4}-\d\d-\d\d)[ \t\r\n]*$', 1) AS DATE) AS any_day,
           TRY_CAST(regexp_extract(
               COLUMNS(['age', 'months_employed', 'bank_relationship_months', 'dependents', 'credit_history_months',
                        'previous_loans', 'previous_defaults', 'bureau_inquiries_90d', 'open_credit_lines',
                        'delinquency_12m', 'term_months', 'device_age_months', 'email_age_months',
                        'credit_score_internal']),
               '^[ \t\r\n]*([+-]?\d+)[ \t\r\n]*$', 1) AS INT),
           TRY_CAST(regexp_extract(
               COLUMNS(['monthly_income', 'credit_utilization', 'avg_payment_delay_days', 'monthly_existing_debt',
                        'requested_amount', 'estimated_installment', 'debt_to_income', 'digital_behavior_score',
                        'ip_risk_score', 'approved_amount', 'interest_rate_monthly']),
               '^[ \t\r\n]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\r\n]*$', 1) AS DECIMAL(38, 18)),
           list_position(['1', 'true', 't', 'yes', '0', 'false', 'f', 'no'], lower(
               COLUMNS(['phone_verified', 'document_consistency', 'approved', 'default_90d', 'fraud_confirmed']))) <= 4
    FROM bare
)
SELECT * EXCLUDE (any_day), if(any_day >= DATE '0001-01-01', any_day, NULL) AS application_date FROM readable
