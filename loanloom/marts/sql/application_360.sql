SELECT application_key, application_id, date_key, customer_key, customer_id,
       location_key, channel_key, credit_profile_key, digital_risk_key,
       dim_date.* EXCLUDE (date_key) RENAME (full_date AS application_date),
       dim_location.* EXCLUDE (location_key),
       dim_channel.* EXCLUDE (channel_key),
       dim_customer.* EXCLUDE (customer_key, customer_id),
       dim_credit_profile.* EXCLUDE (credit_profile_key),
       dim_digital_risk.* EXCLUDE (digital_risk_key),
       requested_amount, loan_purpose, term_months, estimated_installment, credit_score_internal, risk_band,
       approved, approved_amount, interest_rate_monthly, default_90d, fraud_confirmed,
       if(approved IS NULL, 'unknown', if(approved, 'approved', 'rejected')) AS decision_status,
       coalesce(COLUMNS(['approved', 'default_90d', 'fraud_confirmed'])::INT, 0) AS "\0_flag",
       (round(requested_amount * 1000000 / nullif(monthly_income * 100, 0)) / 1e4)::DECIMAL(18, 4)
           AS requested_amount_to_income,
       (round(estimated_installment * 1000000 / nullif(monthly_income * 100, 0)) / 1e4)::DECIMAL(18, 4)
           AS installment_to_income
FROM fact_applications NATURAL JOIN dim_date NATURAL JOIN dim_location NATURAL JOIN dim_channel
     NATURAL JOIN dim_customer NATURAL JOIN dim_credit_profile NATURAL JOIN dim_digital_risk
