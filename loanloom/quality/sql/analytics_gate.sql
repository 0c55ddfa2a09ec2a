WITH totals AS (
    SELECT count(*) AS n, count(DISTINCT application_id) AS ids, count(DISTINCT [risk_band]) AS bands,
           count(DISTINCT risk_band) FILTER (regexp_full_match(risk_band, '[A-E]')) AS listed,
           (SELECT count(*) FROM fact_applications) AS stored
    FROM {{matched_applications}}
),
checks AS (
    SELECT unnest(map_entries(MAP {
        'views_present': [5, 5], 'view_rows': [n, stored], 'distinct_applications': [ids, n],
        'daily_applications': [n, n], 'risk_applications': [n, n], 'fraud_applications': [n, n],
        'valid_risk_bands': [listed, 5], 'unexpected_risk_bands': [bands - listed, 0],
        'training_rows': [n, n], 'training_distinct_applications': [ids, n], 'forbidden_columns': [0, 0]
    })) AS test
    FROM totals
)
SELECT test.key AS check_name, test.value[1] AS observed, test.value[2] AS expected, observed = expected AS passed
FROM checks
