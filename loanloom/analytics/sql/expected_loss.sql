SELECT application_key, risk_band, approved_amount,
       count(default_90d) OVER band AS matured_loans,
       avg(default_90d::INT) OVER band AS default_probability,
       default_probability * 0.45 * approved_amount AS expected_loss
FROM fact_applications
WHERE approved
WINDOW band AS (PARTITION BY risk_band)
QUALIFY default_90d IS NULL
