WITH covered AS (
    SELECT DISTINCT credit_score_internal AS cutoff,
           count(*) OVER above AS applications,
           (round(1e4 * applications / count(*) OVER ()) / 100)::DECIMAL(5, 2) AS pass_rate_pct,
           (sum(coalesce(requested_amount, 0)) OVER above)::DECIMAL(22, 2) AS total_requested_amount,
           count(default_90d) FILTER (approved) OVER above AS matured_loans,
           count() FILTER (approved AND default_90d) OVER above AS defaults,
           (sum(if(approved AND default_90d, coalesce(approved_amount, 0), 0)) OVER above)::DECIMAL(22, 2)
               AS default_exposure
    FROM fact_applications
    WHERE credit_score_internal IS NOT NULL
    WINDOW above AS (ORDER BY credit_score_internal DESC)
)
SELECT *, (round(1e4 * defaults / nullif(matured_loans, 0)) / 100)::DECIMAL(5, 2) AS default_rate_pct FROM covered
