SELECT source_file,
       count() FILTER (is_data) AS data_records,
       count() FILTER (is_data AND fields IS NULL) AS malformed_records,
       count(DISTINCT fields[1]) FILTER (is_data) AS distinct_applications,
       CASE WHEN malformed_records > 0 THEN 'malformed' WHEN data_records = 0 THEN 'empty'
            WHEN data_records <> distinct_applications THEN 'duplicate_or_null_id' ELSE 'accepted' END AS verdict
FROM {{csv_records}}
GROUP BY source_file
