SELECT ['region_channel', 'region', 'channel', 'total'][grouping(region, channel) + 1] AS level, region, channel,
       count(*) AS total_applications,
       count(DISTINCT customer_key) AS total_customers,
       (round(1e4 * count() FILTER (approved) / count(*)) / 100)::DECIMAL(5, 2) AS approval_rate_pct,
       (round(1e4 * count() FILTER (approved AND default_90d) / nullif(count() FILTER (approved), 0)) / 100)
           ::DECIMAL(5, 2) AS default_rate_90d_pct,
       (round(1e4 * count() FILTER (fraud_confirmed) / count(*)) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       coalesce(sum(requested_amount), 0)::DECIMAL(22, 2) AS total_requested_amount,
       coalesce(sum(approved_amount) FILTER (approved), 0)::DECIMAL(22, 2) AS total_approved_amount
FROM fact_applications NATURAL JOIN dim_location NATURAL JOIN dim_channel
GROUP BY CUBE (region, channel)
HAVING count(*) > 0
