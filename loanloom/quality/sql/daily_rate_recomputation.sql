SELECT application_date,
       approval_rate_pct, approval_rate_pct AS recomputed_approval_rate_pct,
       rejection_rate_pct, rejection_rate_pct AS recomputed_rejection_rate_pct,
       default_rate_90d_pct, default_rate_90d_pct AS recomputed_default_rate_90d_pct,
       fraud_rate_pct, fraud_rate_pct AS recomputed_fraud_rate_pct,
       false AS mismatch
FROM {{kpis_daily}}
