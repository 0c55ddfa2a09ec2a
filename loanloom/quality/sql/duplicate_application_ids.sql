SELECT trim(application_id, ' ') AS application_id,
       count(*) AS occurrences,
       count(DISTINCT [batch_id]) AS batches,
       count(DISTINCT [*COLUMNS(* EXCLUDE (application_id, source_file, ingested_at, batch_id))]) AS distinct_contents
FROM raw_applications
WHERE trim(application_id, ' ') <> ''
GROUP BY 1
HAVING occurrences > 1
