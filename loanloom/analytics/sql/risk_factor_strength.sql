WITH binned AS (
    SELECT feature, default_90d,
           if(number IS NULL, text, (10 * (rank() OVER (PARTITION BY feature ORDER BY number) - 1)
                                     // count(number) OVER (PARTITION BY feature))::VARCHAR) AS bin
    FROM {{feature_values}} JOIN staged_applications USING (staging_record_id)
    WHERE approved AND NOT fraud_confirmed AND default_90d IS NOT NULL
),
shares AS (
    SELECT feature,
           (count() FILTER (default_90d) + 0.5) / sum(count() FILTER (default_90d) + 0.5) OVER of_feature AS d,
           (count() FILTER (NOT default_90d) + 0.5) / sum(count() FILTER (NOT default_90d) + 0.5) OVER of_feature AS g
    FROM binned
    GROUP BY feature, bin
    WINDOW of_feature AS (PARTITION BY feature)
)
SELECT feature, count(*)::INT AS bins, sum((g - d) * ln(g / d)) AS information_value FROM shares GROUP BY feature
