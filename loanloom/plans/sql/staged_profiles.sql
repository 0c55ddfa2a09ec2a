-- Staged rows with both profiles as single values, laid out like the rows of their dimensions.
SELECT *,
       struct_pack(previous_loans, previous_defaults, bureau_inquiries_90d, open_credit_lines, credit_utilization,
                   delinquency_12m, avg_payment_delay_days, monthly_existing_debt, debt_to_income) AS credit,
       struct_pack(digital_behavior_score, device_age_months, email_age_months, phone_verified, document_consistency,
                   ip_risk_score) AS digital
FROM staged_applications
