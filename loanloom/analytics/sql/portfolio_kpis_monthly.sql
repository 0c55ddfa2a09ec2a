WITH dated AS (
    SELECT *, date_trunc('month', application_date)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY customer_key) AS first_month,
           if(approved, interest_rate_monthly, NULL) AS rate
    FROM fact_applications
    WHERE application_date IS NOT NULL
),
months AS (
    SELECT month_start,
           count(*) AS total_applications,
           count(DISTINCT customer_key) AS total_customers,
           count(DISTINCT customer_key) FILTER (month_start = first_month) AS new_customers,
           coalesce(sum(requested_amount), 0)::DECIMAL(22, 2) AS total_requested_amount,
           coalesce(sum(approved_amount) FILTER (approved), 0)::DECIMAL(22, 2) AS total_approved_amount,
           (round(sum(rate) * 10000 / count(rate)) / 1e4)::DECIMAL(6, 4) AS avg_interest_rate_monthly
    FROM dated
    GROUP BY month_start
)
SELECT *, (sum(total_approved_amount) OVER (ORDER BY month_start))::DECIMAL(22, 2) AS portfolio_amount,
       (round(total_approved_amount * 1000000 / nullif((portfolio_amount - total_approved_amount) * 100, 0)) / 100)
           ::DECIMAL(22, 2) AS portfolio_growth_pct
FROM months
