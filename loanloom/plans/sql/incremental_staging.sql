SELECT batch_id,
       count(*) AS raw_rows,
       count() FILTER (batch_reason IS NULL) AS valid_rows,
       count(batch_reason) AS rejected_rows,
       count() FILTER (batch_reason IS NULL AND (default_90d IS NULL OR fraud_confirmed IS NULL)) AS pending_rows
FROM {{judged_rows}}
GROUP BY batch_id
