-- The empty union only puts the columns in table order.
SELECT * EXCLUDE (staging_record_id, staging_loaded_at) FROM staged_applications WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (landed, batch_id, reason, batch_reason) RENAME (ingested_at AS raw_ingested_at)
FROM {{judged_rows}}
WHERE reason IS NULL
