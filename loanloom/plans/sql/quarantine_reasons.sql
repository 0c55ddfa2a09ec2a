-- The quarantine without its JSON payload, whose layout is free.
SELECT application_id, customer_id, reason AS rejection_reason, source_file, ingested_at AS raw_ingested_at
FROM {{judged_rows}}
WHERE reason IS NOT NULL
