SELECT risk_band, total_applications, total_approved_amount
FROM {{risk_band_analysis}}
WHERE regexp_full_match(risk_band, '[A-E]') IS NOT TRUE
