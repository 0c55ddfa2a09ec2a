WITH groups AS (
    SELECT attribute, group_value, count(*) AS applications, avg(approved::INT) AS approval_rate,
           avg(interest_rate_monthly) FILTER (approved) AS avg_interest_rate,
           avg(default_90d::INT) FILTER (approved) AS default_rate
    FROM (
        SELECT *, unnest(['gender', 'marital_status', 'age_decade']) AS attribute,
               unnest([gender, marital_status, (10 * floor(age / 10))::BIGINT::VARCHAR]) AS group_value
        FROM staged_applications
        WHERE approved IS NOT NULL
    )
    GROUP BY attribute, group_value
)
SELECT attribute, group_value, applications, approval_rate,
       approval_rate / nullif(max(approval_rate) FILTER (group_value IS NOT NULL AND applications >= 30)
                                  OVER (PARTITION BY attribute), 0) AS impact_ratio,
       avg_interest_rate, default_rate
FROM groups
