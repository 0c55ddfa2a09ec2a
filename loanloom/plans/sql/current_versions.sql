-- Each application's last version among those that are valid within their batch.
SELECT *, count(*) OVER (PARTITION BY application_id) AS versions
FROM {{judged_rows}}
WHERE batch_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC, batch_id DESC NULLS LAST) = 1
