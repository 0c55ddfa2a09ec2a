WITH days AS (
    SELECT channel,
           unnest(generate_series(min(application_date), max(application_date), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM staged_applications
    GROUP BY channel
),
in_window AS (SELECT *, application_date + unnest(range(30))::INT AS as_of_date FROM staged_applications)
SELECT channel, as_of_date,
       count(application_id) AS total_applications,
       count() FILTER (approved) AS approved_applications,
       (round(1e4 * approved_applications / nullif(total_applications, 0)) / 100)::DECIMAL(5, 2) AS approval_rate_pct,
       (round(1e4 * count() FILTER (approved AND default_90d) / nullif(approved_applications, 0)) / 100)::DECIMAL(5, 2)
           AS default_rate_90d_pct,
       (round(1e4 * count() FILTER (fraud_confirmed) / nullif(total_applications, 0)) / 100)::DECIMAL(5, 2)
           AS fraud_rate_pct
FROM days LEFT JOIN in_window USING (channel, as_of_date)
GROUP BY channel, as_of_date
