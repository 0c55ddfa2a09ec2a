WITH judged AS {{judged_deliveries}},
sizes AS (
    SELECT (SELECT count(*) FROM judged) AS raw,
           count(*) AS staging,
           (SELECT count(reason) FROM judged) AS rejected,
           count(DISTINCT customer_id) AS dim_customer,
           count(DISTINCT uf) AS dim_location,
           count(DISTINCT channel) AS dim_channel,
           count(DISTINCT (previous_loans, previous_defaults, bureau_inquiries_90d, open_credit_lines,
                           credit_utilization, delinquency_12m, avg_payment_delay_days, monthly_existing_debt,
                           debt_to_income)) AS dim_credit_profile,
           count(DISTINCT (digital_behavior_score, device_age_months, email_age_months, phone_verified,
                           document_consistency, ip_risk_score)) AS dim_digital_risk,
           coalesce(max(application_date) - min(application_date) + 1, 0) AS dim_date,
           count(*) AS fact,
           count(*) AS application_360,
           count(DISTINCT application_date) AS kpis_daily,
           count(DISTINCT risk_band) AS risk_band_analysis,
           count(DISTINCT (application_date, uf, channel)) AS fraud_monitoring,
           count(*) AS model_training_dataset
    FROM judged
    WHERE reason IS NULL
)
SELECT *, if(EXISTS (FROM judged), 'completed', 'failed') AS batch_status
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME object_name VALUE row_count)
