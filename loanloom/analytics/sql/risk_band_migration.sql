WITH days AS (
    SELECT customer_id, application_date, risk_band, approved, default_90d
    FROM staged_applications
    WHERE risk_band IN ('A', 'B', 'C', 'D', 'E')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, application_date ORDER BY staging_loaded_at DESC, application_id DESC
    ) = 1
)
SELECT earlier.risk_band AS from_band, later.risk_band AS to_band,
       count(*) AS moves,
       (round(1e4 * count(*) / sum(count(*)) OVER (PARTITION BY from_band)) / 100)::DECIMAL(5, 2) AS share_pct,
       (round(10 * sum(later.application_date - earlier.application_date) / count(*)) / 10)::DECIMAL(9, 1)
           AS avg_days_between,
       (round(1e4 * count() FILTER (later.approved AND later.default_90d) / nullif(count() FILTER (later.approved), 0))
           / 100)::DECIMAL(5, 2) AS default_rate_90d_pct
FROM days later ASOF JOIN days earlier
    ON later.customer_id = earlier.customer_id AND later.application_date > earlier.application_date
GROUP BY from_band, to_band
