SELECT phone_verified, document_consistency, (20 * floor(ip_risk_score / 20))::INT AS ip_risk_band,
       count(*) AS total_applications,
       count() FILTER (fraud_confirmed) AS confirmed_fraud_cases,
       (round(1e4 * confirmed_fraud_cases / total_applications) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       (round(1e4 * count() FILTER (fraud_confirmed AND NOT approved) / nullif(confirmed_fraud_cases, 0)) / 100)
           ::DECIMAL(5, 2) AS fraud_detection_rate_pct,
       coalesce(sum(approved_amount) FILTER (fraud_confirmed AND approved), 0)::DECIMAL(22, 2)
           AS approved_exposure_confirmed_fraud
FROM fact_applications JOIN dim_digital_risk USING (digital_risk_key)
GROUP BY phone_verified, document_consistency, ip_risk_band
