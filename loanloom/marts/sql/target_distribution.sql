SELECT COLUMNS('^(selection|target|eligible)_'), count(*) AS "rows"
FROM {{model_training_dataset}}
GROUP BY ALL
ORDER BY ALL DESC NULLS FIRST
