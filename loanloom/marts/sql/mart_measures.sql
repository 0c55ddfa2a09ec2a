-- Every measure at the grain of each aggregate mart. DuckDB divides in doubles, so quotients are taken in
-- whole units of the last decimal place, where a tie is exact.
SELECT CASE WHEN grouping(risk_band) = 0 THEN 'risk' WHEN grouping(uf) = 0 THEN 'fraud' ELSE 'daily' END AS mart,
       application_date, year, quarter, month, month_name, week_of_year, risk_band, uf, region, channel, channel_group,
       count(*) AS total_applications,
       count() FILTER (approved) AS approved_applications,
       count() FILTER (NOT approved) AS rejected_applications,
       count() FILTER (defaulted) AS defaulted_approved_applications,
       count() FILTER (fraud_confirmed) AS confirmed_fraud_cases,
       count() FILTER (NOT phone_verified) AS unverified_phone_cases,
       count() FILTER (NOT document_consistency) AS inconsistent_document_cases,
       (round(1e4 * approved_applications / total_applications) / 100)::DECIMAL(5, 2) AS approval_rate_pct,
       (round(1e4 * rejected_applications / total_applications) / 100)::DECIMAL(5, 2) AS rejection_rate_pct,
       (round(1e4 * confirmed_fraud_cases / total_applications) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       (round(1e4 * defaulted_approved_applications / nullif(approved_applications, 0)) / 100)::DECIMAL(5, 2)
           AS default_rate_90d_pct,
       sum(requested_amount)::DECIMAL(22, 2) AS total_requested_amount,
       sum(coalesce(granted, 0))::DECIMAL(22, 2) AS total_approved_amount,
       sum(coalesce(granted * defaulted::INT, 0))::DECIMAL(22, 2) AS exposure_default_90d,
       sum(coalesce(requested_amount * fraud_confirmed::INT, 0))::DECIMAL(22, 2) AS requested_amount_confirmed_fraud,
       sum(coalesce(granted * fraud_confirmed::INT, 0))::DECIMAL(22, 2) AS approved_exposure_confirmed_fraud,
       (round(sum(requested_amount) * 100 / count(requested_amount)) / 100)::DECIMAL(12, 2) AS avg_requested_amount,
       (round(sum(granted) * 100 / count(granted)) / 100)::DECIMAL(12, 2) AS avg_approved_amount,
       (round(sum(credit_score_internal) * 100 / count(credit_score_internal)) / 100)::DECIMAL(12, 2)
           AS avg_credit_score,
       (round(sum(debt_to_income) * 10000 / count(debt_to_income)) / 1e4)::DECIMAL(7, 4) AS avg_debt_to_income,
       (round(sum(credit_utilization) * 10000 / count(credit_utilization)) / 1e4)::DECIMAL(7, 4)
           AS avg_credit_utilization,
       (round(sum(ip_risk_score) * 100 / count(ip_risk_score)) / 100)::DECIMAL(5, 2) AS avg_ip_risk_score,
       (round(sum(digital_behavior_score) * 100 / count(digital_behavior_score)) / 100)::DECIMAL(5, 2)
           AS avg_digital_behavior_score,
       max(ip_risk_score) AS max_ip_risk_score
FROM {{matched_applications}}
GROUP BY GROUPING SETS (
    (application_date, year, quarter, month, month_name, week_of_year),
    (risk_band),
    (application_date, uf, region, channel, channel_group)
)
