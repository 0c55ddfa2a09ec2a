WITH texts AS (
    SELECT *, [coalesce(trim(to_json(landed) ->> name, ' '), '') = '' FOR name IN map_keys(allowed)] AS blank
    FROM {{field_verdicts}}
)
SELECT ingested_at::DATE AS ingestion_date,
       count(*) AS raw_rows,
       count() FILTER (application_id IS NULL OR customer_id IS NULL OR list_bool_or(blank)) AS blank_rows,
       count() FILTER (list_count(map_values(allowed)) + list_sum(blank::INT[]) < len(blank)) AS malformed_rows,
       count() FILTER (NOT list_bool_and(map_values(allowed))) AS disallowed_rows,
       max(ingested_at::DATE - application_date)::INT AS max_delay_days
FROM texts
GROUP BY ingestion_date
