WITH placed AS (
    SELECT customer_key, employment_type,
           if(monthly_income IS NULL, NULL,
              1 + 4 * (rank() OVER (ORDER BY monthly_income) - 1) // count(monthly_income) OVER ())::INT
               AS income_quartile,
           if(credit_history_months IS NULL, NULL,
              1 + 4 * (rank() OVER (ORDER BY credit_history_months) - 1) // count(credit_history_months) OVER ())::INT
               AS history_quartile
    FROM dim_customer
)
SELECT income_quartile, employment_type, history_quartile,
       count(DISTINCT customer_key) AS customers,
       count(application_key) AS total_applications,
       count() FILTER (approved) AS approved_applications,
       (round(1e4 * approved_applications / nullif(total_applications, 0)) / 100)::DECIMAL(5, 2) AS approval_rate_pct,
       (round(1e4 * count() FILTER (approved AND default_90d) / nullif(approved_applications, 0)) / 100)::DECIMAL(5, 2)
           AS default_rate_90d_pct,
       coalesce(sum(approved_amount) FILTER (approved), 0)::DECIMAL(22, 2) AS total_approved_amount
FROM placed LEFT JOIN fact_applications USING (customer_key)
GROUP BY income_quartile, employment_type, history_quartile
