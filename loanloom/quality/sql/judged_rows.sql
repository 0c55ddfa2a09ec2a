-- Raw rows in their stored types, with the reason to reject each in a full refresh and within its batch.
WITH fired AS (
    SELECT *,
           [rule.key FOR rule IN rules IF rule.value] AS codes,
           if(greatest(length(application_id), length(customer_id)) > 30 OR list_bool_or(map_values(overflows)),
              'does_not_fit', NULL) AS misfit,
           [if(repeated_in_batch, '', 'duplicate_application_id'),
            if(trim(landed.default_90d, ' ') <> '', '', 'invalid_default_90d'),
            if(trim(landed.fraud_confirmed, ' ') <> '', '', 'invalid_fraud_confirmed')] AS waived
    FROM {{rule_results}}
)
SELECT * EXCLUDE (allowed, overflows, rules, repeated, repeated_in_batch, codes, misfit, waived) REPLACE (
           TRY_CAST(monthly_income AS DECIMAL(12, 2)) AS monthly_income,
           TRY_CAST(credit_utilization AS DECIMAL(6, 3)) AS credit_utilization,
           TRY_CAST(avg_payment_delay_days AS DECIMAL(12, 2)) AS avg_payment_delay_days,
           TRY_CAST(monthly_existing_debt AS DECIMAL(12, 2)) AS monthly_existing_debt,
           TRY_CAST(requested_amount AS DECIMAL(12, 2)) AS requested_amount,
           TRY_CAST(estimated_installment AS DECIMAL(12, 2)) AS estimated_installment,
           TRY_CAST(debt_to_income AS DECIMAL(6, 3)) AS debt_to_income,
           TRY_CAST(digital_behavior_score AS DECIMAL(5, 2)) AS digital_behavior_score,
           TRY_CAST(ip_risk_score AS DECIMAL(5, 2)) AS ip_risk_score,
           TRY_CAST(approved_amount AS DECIMAL(12, 2)) AS approved_amount,
           TRY_CAST(interest_rate_monthly AS DECIMAL(6, 4)) AS interest_rate_monthly),
       coalesce(nullif(array_to_string(codes, '; '), ''), misfit) AS reason,
       coalesce(nullif(array_to_string([code FOR code IN codes IF NOT list_contains(waived, code)], '; '), ''), misfit)
           AS batch_reason
FROM fired
