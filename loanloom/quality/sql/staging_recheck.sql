SELECT count(*) AS staging_rows,
       count(DISTINCT application_id) FILTER (copies > 1) AS duplicate_ids,
       count(*) - count(COLUMNS(['application_id', 'customer_id', 'application_date',
                                 'source_file', 'raw_ingested_at'])) AS "null_\0",
       count() FILTER (age < 18 OR age > 80) AS invalid_age,
       count() FILTER (monthly_income <= 0) AS invalid_income,
       count() FILTER (requested_amount <= 0) AS invalid_requested_amount,
       count() FILTER (approved_amount > requested_amount) AS invalid_approved_amount,
       count() FILTER (credit_score_internal < 250 OR credit_score_internal > 950) AS invalid_score,
       count() FILTER (NOT regexp_full_match(risk_band, '[A-E]')) AS invalid_risk_band
FROM (SELECT *, count(*) OVER (PARTITION BY application_id) AS copies FROM staged_applications)
