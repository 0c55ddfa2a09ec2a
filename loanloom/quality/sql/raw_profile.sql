SELECT count(*) AS raw_rows,
       count(DISTINCT application_id) AS distinct_applications,
       min(application_date) AS min_application_date,
       max(application_date) AS max_application_date,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       raw_rows > 0 AND raw_rows = distinct_applications AS gate_passed
FROM raw_applications
