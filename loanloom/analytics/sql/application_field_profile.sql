WITH fields AS (
    SELECT column_name AS field_name, regexp_matches(column_type, 'INTEGER|DECIMAL') AS is_numeric
    FROM (DESCRIBE SELECT * EXCLUDE (staging_record_id, source_file, raw_ingested_at, staging_loaded_at)
          FROM staged_applications)
),
cells AS (
    SELECT field_name, text, if(is_numeric, TRY_CAST(text AS DOUBLE), NULL) AS number,
           count(*) OVER (PARTITION BY field_name, text) AS n
    FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_applications)
          UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(*))))
    JOIN fields USING (field_name)
)
SELECT field_name,
       count(n) - count(text) AS null_rows,
       count(DISTINCT text) AS distinct_values,
       first(text ORDER BY n DESC, number, text) FILTER (text IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_rows,
       min(number) AS minimum,
       quantile_disc(number, 0.25) AS q1,
       quantile_disc(number, 0.5) AS median,
       quantile_disc(number, 0.75) AS q3,
       max(number) AS maximum,
       avg(number) AS mean,
       stddev_pop(number) AS stddev
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name
