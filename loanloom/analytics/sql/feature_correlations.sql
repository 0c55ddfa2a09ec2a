WITH numbers AS (FROM {{feature_values}} WHERE is_numeric)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       count(a.number + b.number) AS pair_rows,
       nullif(corr(a.number, b.number), 'NaN') AS correlation
FROM numbers a JOIN numbers b USING (staging_record_id)
WHERE a.feature < b.feature
GROUP BY feature_a, feature_b
