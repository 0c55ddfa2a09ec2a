-- The training dataset's columns, from a relation called applications.
SELECT application_id, application_date, uf, region, channel, channel_group, age, gender, education, employment_type,
       months_employed, monthly_income, bank_relationship_months, marital_status, dependents, housing_status,
       credit_history_months, previous_loans, previous_defaults, bureau_inquiries_90d, open_credit_lines,
       credit_utilization, delinquency_12m, avg_payment_delay_days, monthly_existing_debt, debt_to_income,
       requested_amount, loan_purpose, term_months, estimated_installment,
       (round(requested_amount * 1000000 / nullif(monthly_income * 100, 0)) / 1e4)::DECIMAL(18, 4)
           AS requested_amount_to_income,
       (round(estimated_installment * 1000000 / nullif(monthly_income * 100, 0)) / 1e4)::DECIMAL(18, 4)
           AS installment_to_income,
       digital_behavior_score, device_age_months, email_age_months, phone_verified, document_consistency, ip_risk_score,
       approved AS selection_approved,
       COLUMNS(['default_90d', 'fraud_confirmed']) AS "target_\0",
       coalesce(approved AND NOT fraud_confirmed AND default_90d IS NOT NULL, false) AS eligible_default_model,
       fraud_confirmed IS NOT NULL AS eligible_fraud_model
FROM applications
