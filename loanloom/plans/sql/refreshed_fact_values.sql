-- The rebuilt fact without the three keys that may be given in any order.
SELECT application_id,
       dense_rank() OVER (ORDER BY customer_id) AS customer_key,
       dense_rank() OVER (ORDER BY uf) AS location_key,
       dense_rank() OVER (ORDER BY channel) AS channel_key,
       strftime(application_date, '%Y%m%d')::BIGINT AS date_key,
       application_date, requested_amount, loan_purpose, term_months, estimated_installment, credit_score_internal,
       risk_band, approved, approved_amount, interest_rate_monthly, default_90d, fraud_confirmed
FROM staged_applications
