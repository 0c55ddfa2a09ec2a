SELECT application_date - days_back::INT AS window_start, uf,
       count(*) AS total_applications,
       count() FILTER (fraud_confirmed) AS confirmed_fraud_cases,
       (round(1e4 * confirmed_fraud_cases / total_applications) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       count() FILTER (NOT phone_verified) AS unverified_phone_cases,
       count() FILTER (NOT document_consistency) AS inconsistent_document_cases,
       max(ip_risk_score) AS max_ip_risk_score
FROM (SELECT *, unnest(range(7)) AS days_back FROM staged_applications)
GROUP BY window_start, uf
