-- The change type of every raw row, from comparing contents rather than hashes.
WITH landed AS (
    SELECT nullif(trim(application_id, ' '), '') AS id, batch_id, ingested_at,
           [*COLUMNS(* EXCLUDE (source_file, ingested_at, batch_id))] AS content,
           dense_rank() OVER (PARTITION BY trim(application_id, ' ') ORDER BY ingested_at NULLS FIRST) AS delivery
    FROM raw_applications
)
SELECT id AS application_id, batch_id, ingested_at,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN delivery = 1 THEN 'new'
            WHEN EXISTS (FROM landed p WHERE p.id = r.id AND p.delivery = r.delivery - 1
                                         AND p.content IS NOT DISTINCT FROM r.content) THEN 'unchanged'
            ELSE 'changed' END AS change_type
FROM landed r
