SELECT application_date,
       count() FILTER (defaulted) AS defaults_before,
       count() FILTER (approved AND updated.default_90d) AS defaults_after,
       sum(coalesce(granted * stored.default_90d::INT, 0))::DECIMAL(22, 2) AS exposure_before,
       sum(coalesce(granted * updated.default_90d::INT, 0))::DECIMAL(22, 2) AS exposure_after,
       count() FILTER (stored.fraud_confirmed) AS frauds_before,
       count() FILTER (updated.fraud_confirmed) AS frauds_after
FROM {{matched_applications}} stored JOIN {{late_outcome_upsert}} updated USING (application_key)
GROUP BY application_date
HAVING defaults_before <> defaults_after OR exposure_before <> exposure_after OR frauds_before <> frauds_after
