SELECT unnest(['vw_credit_application_360', 'vw_credit_kpis_daily', 'vw_credit_risk_analysis', 'vw_fraud_monitoring',
               'vw_model_training_dataset']) AS view_name,
       unnest([67, 20, 15, 15, 43]) AS column_count,
       unnest([count(*), count(DISTINCT application_date), count(DISTINCT [risk_band]),
               count(DISTINCT (application_date, uf, channel)), count(*)]) AS row_count,
       (SELECT count(*) FROM fact_applications) AS fact_rows
FROM {{matched_applications}}
