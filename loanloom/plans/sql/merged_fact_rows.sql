-- The merged fact without application_key, which is free for new rows.
WITH sides AS (
    SELECT application_key, application_id, customer_id, uf, channel, full_date, credit, digital,
           struct_pack(application_date, requested_amount, loan_purpose, term_months, estimated_installment,
                       credit_score_internal, risk_band, approved, approved_amount, interest_rate_monthly,
                       default_90d, fraud_confirmed) AS loan
    FROM (
        SELECT *, application_date AS full_date FROM {{staged_profiles}}
        UNION ALL BY NAME
        SELECT *, stored_credit AS credit, stored_digital AS digital
        FROM fact_applications NATURAL LEFT JOIN dim_customer NATURAL LEFT JOIN dim_location
             NATURAL LEFT JOIN dim_channel NATURAL LEFT JOIN dim_date
             NATURAL LEFT JOIN {{stored_credit_profiles}} NATURAL LEFT JOIN {{stored_digital_profiles}}
    )
),
packed AS (
    SELECT application_key, application_id,
           struct_pack(*COLUMNS(* EXCLUDE (application_key, application_id))) AS content
    FROM sides
),
merged AS (
    SELECT stored.application_key AS stored_key, application_id, coalesce(staged.content, stored.content) AS result,
           CASE WHEN stored.content IS NULL THEN 'insert'
                WHEN result IS DISTINCT FROM stored.content THEN 'update' ELSE 'unchanged' END AS merge_action
    FROM (FROM packed WHERE application_key IS NOT NULL) stored
    FULL JOIN (FROM packed WHERE application_key IS NULL) staged USING (application_id)
)
SELECT stored_key, application_id, result.customer_id, result.uf, result.channel, unnest(result.loan), merge_action
FROM merged
