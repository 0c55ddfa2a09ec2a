-- The empty union only puts the fields in file order.
SELECT * EXCLUDE (staging_record_id, source_file, raw_ingested_at, staging_loaded_at)
FROM staged_applications
WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (landed, source_file, ingested_at, batch_id) FROM {{typed_rows}}
