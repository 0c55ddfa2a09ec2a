SELECT dimension, missing_key, count(*) AS fact_rows
FROM (
    SELECT 'dim_customer' AS dimension, customer_key AS missing_key
    FROM fact_applications ANTI JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'dim_location', location_key FROM fact_applications ANTI JOIN dim_location USING (location_key)
    UNION ALL SELECT 'dim_channel', channel_key FROM fact_applications ANTI JOIN dim_channel USING (channel_key)
    UNION ALL SELECT 'dim_date', date_key FROM fact_applications ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'dim_credit_profile', credit_profile_key
              FROM fact_applications ANTI JOIN dim_credit_profile USING (credit_profile_key)
    UNION ALL SELECT 'dim_digital_risk', digital_risk_key
              FROM fact_applications ANTI JOIN dim_digital_risk USING (digital_risk_key)
)
GROUP BY ALL
