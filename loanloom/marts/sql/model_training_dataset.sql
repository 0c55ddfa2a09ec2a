WITH applications AS {{matched_applications}}
SELECT * FROM {{training_columns}}
