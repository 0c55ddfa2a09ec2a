-- The AUC from the rank sum of the repaid loans.
WITH loans AS (
    SELECT date_trunc('quarter', application_date)::DATE AS quarter_start,
           credit_score_internal AS score, default_90d AS bad
    FROM fact_applications
    WHERE approved AND NOT fraud_confirmed
),
ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
           count() FILTER (bad) OVER up / nullif(count() FILTER (bad) OVER whole, 0)
               - count() FILTER (NOT bad) OVER up / nullif(count() FILTER (NOT bad) OVER whole, 0) AS gap
    FROM loans
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW whole AS (PARTITION BY quarter_start), up AS (whole ORDER BY score)
)
SELECT quarter_start, count(*) AS loans, count() FILTER (bad) AS defaults,
       (avg(mid_rank) FILTER (NOT bad) - (count() FILTER (NOT bad) + 1) / 2) / nullif(defaults, 0) AS auc,
       max(abs(gap)) AS ks
FROM ranked
GROUP BY quarter_start
