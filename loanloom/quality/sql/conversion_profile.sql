WITH kinds AS (
    SELECT column_name AS field_name, replace(lower(split_part(column_type, '(', 1)), 'integer', 'int') AS target_type
    FROM (DESCRIBE staged_applications)
    WHERE target_type IN ('int', 'decimal', 'date', 'boolean')
),
documents AS (SELECT to_json(landed) AS landed, to_json(t) AS typed FROM {{typed_rows}} t),
tallies AS (
    SELECT field_name, landed ->> field_name AS text, (typed ->> field_name) IS NOT NULL AS converted, count(*) AS n
    FROM (SELECT *, unnest(json_keys(landed)) AS field_name FROM documents)
    GROUP BY ALL
),
judged AS (SELECT *, NOT converted AND coalesce(trim(text, ' ') <> '', false) AS malformed FROM tallies)
SELECT field_name, target_type,
       sum(if(NOT converted AND NOT malformed, n, 0))::BIGINT AS blank_rows,
       sum(if(converted, n, 0))::BIGINT AS converted_rows,
       sum(if(malformed, n, 0))::BIGINT AS malformed_rows,
       first(text ORDER BY n DESC, text) FILTER (malformed) AS top_malformed_value
FROM kinds LEFT JOIN judged USING (field_name)
GROUP BY ALL
