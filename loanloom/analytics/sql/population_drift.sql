WITH binned AS (
    SELECT month_start,
           unnest(['credit_score_internal', 'requested_amount', 'term_months', 'risk_band', 'loan_purpose']) AS feature,
           unnest([floor(credit_score_internal / 50)::BIGINT::VARCHAR, floor(requested_amount / 5000)::BIGINT::VARCHAR,
                   term_months::VARCHAR, risk_band, loan_purpose]) AS bin
    FROM (
        SELECT *, date_trunc('month', application_date)::DATE AS month_start FROM staged_applications
        UNION ALL BY NAME FROM fact_applications
    )
),
shares AS (
    SELECT month_start, feature, bin, count(*) AS n, n / sum(n) OVER (PARTITION BY month_start, feature) AS share
    FROM binned
    GROUP BY month_start, feature, bin
),
months AS (
    SELECT month_start, feature, sum(n)::BIGINT AS applications FROM shares WHERE month_start IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT months.*,
           greatest(max(share) FILTER (s.month_start IS NULL), 1e-4) AS b,
           greatest(max(share) FILTER (s.month_start IS NOT NULL), 1e-4) AS m
    FROM months JOIN shares s USING (feature)
    WHERE s.month_start IS NULL OR s.month_start = months.month_start
    GROUP BY months.month_start, feature, applications, bin
)
SELECT month_start, feature, applications,
       if(EXISTS (FROM fact_applications), sum((m - b) * ln(m / b)), NULL) AS stability_index
FROM compared
GROUP BY month_start, feature, applications
