WITH per_id AS (
    SELECT application_id, count(f.application_key) AS fact_rows, count(s.staging_record_id) > 0 AS is_staged,
           nullif(concat_ws('; ',
               max('application_date') FILTER (s.application_date IS DISTINCT FROM f.application_date),
               max('requested_amount') FILTER (s.requested_amount IS DISTINCT FROM f.requested_amount),
               max('loan_purpose') FILTER (s.loan_purpose IS DISTINCT FROM f.loan_purpose),
               max('term_months') FILTER (s.term_months IS DISTINCT FROM f.term_months),
               max('estimated_installment') FILTER (s.estimated_installment IS DISTINCT FROM f.estimated_installment),
               max('credit_score_internal') FILTER (s.credit_score_internal IS DISTINCT FROM f.credit_score_internal),
               max('risk_band') FILTER (s.risk_band IS DISTINCT FROM f.risk_band),
               max('approved') FILTER (s.approved IS DISTINCT FROM f.approved),
               max('approved_amount') FILTER (s.approved_amount IS DISTINCT FROM f.approved_amount),
               max('interest_rate_monthly') FILTER (s.interest_rate_monthly IS DISTINCT FROM f.interest_rate_monthly),
               max('default_90d') FILTER (s.default_90d IS DISTINCT FROM f.default_90d),
               max('fraud_confirmed') FILTER (s.fraud_confirmed IS DISTINCT FROM f.fraud_confirmed)), '') AS fields
    FROM staged_applications s FULL JOIN fact_applications f USING (application_id)
    GROUP BY application_id
)
SELECT application_id,
       CASE WHEN fact_rows = 0 THEN 'missing_in_fact' WHEN NOT is_staged THEN 'missing_in_staging'
            WHEN fact_rows > 1 THEN 'repeated_in_fact' WHEN fields IS NOT NULL THEN 'values_differ' END AS finding,
       fact_rows,
       if(finding LIKE 'missing%', NULL, fields) AS differing_fields
FROM per_id
WHERE finding IS NOT NULL
