SELECT pipeline_name,
       NOT bool_or(status = 'running') AS opened,
       first(batch_id ORDER BY started_at DESC, batch_id DESC) FILTER (status = 'running') AS blocking_batch_id,
       count(*) + opened::INT AS total_runs,
       count() FILTER (status = 'running') + opened::INT AS running_runs
FROM batch_control
GROUP BY pipeline_name
