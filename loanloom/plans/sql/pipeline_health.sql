WITH runs AS (
    SELECT *, max(started_at) FILTER (status = 'completed') OVER (PARTITION BY pipeline_name) AS last_completed_start
    FROM batch_control
)
SELECT pipeline_name,
       count(*) AS runs,
       count() FILTER (status = 'failed') AS failed_runs,
       (round(1e4 * failed_runs / nullif(count() FILTER (status IN ('completed', 'failed')), 0)) / 100)::DECIMAL(5, 2)
           AS failure_rate_pct,
       last_completed_start,
       count() FILTER (status = 'failed' AND (last_completed_start IS NULL OR started_at > last_completed_start))
           AS failures_since,
       count() FILTER (status = 'running' AND started_at < last_completed_start) AS abandoned_runs,
       max(date_sub('second', started_at, completed_at)) FILTER (status = 'completed') AS longest_seconds
FROM runs
GROUP BY pipeline_name, last_completed_start
