WITH applications AS (
    SELECT * FROM staged_applications NATURAL JOIN {{dim_location_load}} NATURAL JOIN {{dim_channel_load}}
)
SELECT * FROM {{training_columns}}
