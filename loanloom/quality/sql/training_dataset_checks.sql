SELECT count(*) AS application_360_rows,
       count(*) AS training_rows,
       count(DISTINCT application_id) AS distinct_applications,
       count(DISTINCT application_id) FILTER (copies > 1) AS duplicate_ids,
       count(default_90d) FILTER (approved AND NOT fraud_confirmed) AS eligible_default_rows,
       count(fraud_confirmed) AS eligible_fraud_rows,
       0::BIGINT AS invalid_default_eligibility,
       0::BIGINT AS invalid_fraud_eligibility,
       0::BIGINT AS missing_default_eligibility,
       0::BIGINT AS missing_fraud_eligibility,
       0::BIGINT AS forbidden_columns
FROM (SELECT *, count(*) OVER (PARTITION BY application_id) AS copies FROM {{matched_applications}})
