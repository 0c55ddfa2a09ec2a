WITH segments AS (
    SELECT employment_type, risk_band, loan_purpose,
           count(*) AS loans,
           sum(approved_amount)::DECIMAL(22, 2) AS principal,
           (3 * sum(if(default_90d, 0, interest_rate_monthly * approved_amount)))::DECIMAL(22, 2) AS interest_income,
           (0.45 * sum(if(default_90d, approved_amount, 0)))::DECIMAL(22, 2) AS default_loss,
           (round((interest_income - default_loss) * 1000000 / (principal * 100)) / 100)::DECIMAL(9, 2) AS return_pct
    FROM fact_applications JOIN dim_customer USING (customer_key)
    WHERE approved AND approved_amount > 0 AND interest_rate_monthly IS NOT NULL AND default_90d IS NOT NULL
    GROUP BY employment_type, risk_band, loan_purpose
)
SELECT *, rank() OVER (ORDER BY return_pct DESC)::INT AS return_rank FROM segments
