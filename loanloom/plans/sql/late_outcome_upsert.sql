SELECT application_key, application_id,
       coalesce(e.default_90d, f.default_90d) AS default_90d,
       coalesce(e.fraud_confirmed, f.fraud_confirmed) AS fraud_confirmed,
       coalesce(e.default_90d, f.default_90d) IS DISTINCT FROM f.default_90d
           OR coalesce(e.fraud_confirmed, f.fraud_confirmed) IS DISTINCT FROM f.fraud_confirmed AS changed
FROM fact_applications f LEFT JOIN {{stream_latest_outcomes}} e USING (application_id)
