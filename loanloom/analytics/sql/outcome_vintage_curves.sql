WITH aged AS (
    SELECT date_trunc('month', application_date)::DATE AS vintage_month, approved_amount,
           unnest([30, 60, 90, 120, 150, 180]) AS days_on_book,
           (SELECT min(reported_at)::DATE FROM outcome_events e
            WHERE e.application_id = s.application_id AND outcome_type = 'default_90d' AND outcome_value)
               - application_date AS days_to_report
    FROM staged_applications s
    WHERE approved
)
SELECT vintage_month, days_on_book,
       count(*) AS loans,
       count() FILTER (days_to_report <= days_on_book) AS reported_defaults,
       coalesce(sum(approved_amount) FILTER (days_to_report <= days_on_book), 0)::DECIMAL(22, 2) AS reported_exposure,
       (round(1e4 * reported_defaults / loans) / 100)::DECIMAL(5, 2) AS cumulative_default_pct
FROM aged
GROUP BY vintage_month, days_on_book
