-- The rows of the accepted CSV files, judged like raw rows.
WITH delivered AS {{raw_csv_load}},
raw_applications AS (SELECT *, TIMESTAMP '2000-01-01' AS ingested_at, NULL::VARCHAR AS batch_id FROM delivered)
SELECT * FROM {{judged_rows}}
