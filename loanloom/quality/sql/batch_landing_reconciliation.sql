SELECT batch_id, status AS run_status, raw_rows AS logged_rows, coalesce(found, 0) AS landed_rows,
       landed_rows - logged_rows AS difference,
       CASE WHEN status IS NULL THEN 'not_logged' WHEN raw_rows IS NULL THEN 'no_count'
            WHEN difference < 0 THEN 'rows_missing' WHEN difference > 0 THEN 'rows_extra' ELSE 'match' END AS finding
FROM (SELECT batch_id, count(*) AS found FROM raw_applications GROUP BY batch_id)
FULL JOIN batch_control USING (batch_id)
WHERE found > 0 OR load_type = 'incremental'
