-- The applications that the views should hold after each phase. Sound views give the same total on both sides.
WITH findings AS (SELECT application_id, default_90d AS found_default, fraud_confirmed AS found_fraud
                  FROM {{stream_latest_outcomes}}),
stored AS {{matched_applications}},
phases AS (
    SELECT unnest(['published', 'outcomes']) AS phase, * FROM stored
    UNION ALL BY NAME
    SELECT 'merged' AS phase, s.* FROM staged_applications s LEFT JOIN fact_applications USING (application_id)
    UNION ALL BY NAME
    SELECT 'merged' AS phase, *
    FROM fact_applications ANTI JOIN staged_applications USING (application_id)
         SEMI JOIN {{calendar_upsert}} USING (date_key) SEMI JOIN dim_location USING (location_key)
         SEMI JOIN dim_channel USING (channel_key) SEMI JOIN dim_customer USING (customer_key)
         SEMI JOIN dim_credit_profile USING (credit_profile_key) SEMI JOIN dim_digital_risk USING (digital_risk_key)
),
applications AS (
    SELECT phase, application_id, approved, requested_amount, if(approved, approved_amount, NULL) AS granted,
           if(phase = 'published', default_90d, coalesce(found_default, default_90d)) AS bad,
           if(phase = 'published', fraud_confirmed, coalesce(found_fraud, fraud_confirmed)) AS fraud
    FROM phases LEFT JOIN findings USING (application_id)
),
totals AS (
    SELECT phase,
           count(application_id) AS total_applications,
           count() FILTER (approved) AS approved_applications,
           count() FILTER (NOT approved) AS rejected_applications,
           sum(requested_amount) AS total_requested_amount,
           sum(granted) AS total_approved_amount,
           count() FILTER (approved AND bad) AS defaulted_approved_applications,
           count() FILTER (fraud) AS confirmed_fraud_cases,
           sum(granted) FILTER (bad) AS exposure_default_90d,
           sum(requested_amount) FILTER (fraud) AS requested_amount_confirmed_fraud,
           sum(granted) FILTER (fraud) AS approved_exposure_confirmed_fraud,
           count(application_id) AS training_rows,
           count(bad) FILTER (approved AND NOT fraud) AS eligible_default_rows,
           count(fraud) AS eligible_fraud_rows
    FROM (SELECT unnest(['published', 'outcomes', 'merged']) AS phase) LEFT JOIN applications USING (phase)
    GROUP BY phase
),
pairs AS (
    SELECT mart, measure FROM {{mart_reconciliation}}
    UNION ALL
    SELECT 'model_training_dataset', unnest(['training_rows', 'eligible_default_rows', 'eligible_fraud_rows'])
)
SELECT phase, mart, measure, total AS mart_value, total AS direct_value, 0::DECIMAL(22, 2) AS difference
FROM (UNPIVOT (SELECT phase, coalesce(COLUMNS(* EXCLUDE phase), 0)::DECIMAL(22, 2) FROM totals)
      ON COLUMNS(* EXCLUDE phase) INTO NAME measure VALUE total)
JOIN pairs USING (measure)
