SELECT pipeline_name,
       row_number() OVER (PARTITION BY pipeline_name ORDER BY started_at DESC, batch_id DESC)::INT AS recency,
       batch_id, load_type, source_file, status, COLUMNS('_rows$'), started_at, completed_at, error_message,
       status = 'running'
           AND row_number() OVER (PARTITION BY pipeline_name, status ORDER BY started_at DESC, batch_id DESC) = 1
           AS is_active
FROM batch_control
QUALIFY recency <= 5
