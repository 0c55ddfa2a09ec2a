SELECT layer, application_id, count(*) AS occurrences
FROM (
    SELECT 'staging' AS layer, application_id FROM staged_applications
    UNION ALL SELECT 'fact', application_id FROM fact_applications
    UNION ALL SELECT 'application_360', application_id FROM {{matched_applications}}
)
GROUP BY ALL
HAVING occurrences > 1
