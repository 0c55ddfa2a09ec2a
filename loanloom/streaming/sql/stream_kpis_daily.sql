SELECT application_date,
       count(*) AS total_applications,
       count() FILTER (approved) AS approved_applications,
       count() FILTER (NOT approved) AS rejected_applications,
       count() FILTER (approved AND default_90d) AS defaulted_approved_applications,
       count() FILTER (fraud_confirmed) AS confirmed_fraud_cases,
       (round(1e4 * approved_applications / total_applications) / 100)::DECIMAL(5, 2) AS approval_rate_pct,
       (round(1e4 * defaulted_approved_applications / nullif(approved_applications, 0)) / 100)::DECIMAL(5, 2)
           AS default_rate_90d_pct,
       (round(1e4 * confirmed_fraud_cases / total_applications) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       sum(requested_amount)::DECIMAL(22, 2) AS total_requested_amount,
       sum(coalesce(approved_amount * approved::INT, 0))::DECIMAL(22, 2) AS total_approved_amount
FROM staged_applications
GROUP BY application_date
