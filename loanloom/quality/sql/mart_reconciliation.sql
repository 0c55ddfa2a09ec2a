WITH direct AS (
    SELECT count(*) AS total_applications,
           count() FILTER (approved) AS approved_applications,
           count() FILTER (NOT approved) AS rejected_applications,
           sum(requested_amount) AS total_requested_amount,
           sum(granted) AS total_approved_amount,
           count() FILTER (defaulted) AS defaulted_approved_applications,
           count() FILTER (fraud_confirmed) AS confirmed_fraud_cases,
           sum(granted) FILTER (defaulted) AS exposure_default_90d,
           sum(requested_amount) FILTER (fraud_confirmed) AS requested_amount_confirmed_fraud,
           sum(granted) FILTER (fraud_confirmed) AS approved_exposure_confirmed_fraud
    FROM {{matched_applications}}
),
marts AS (
    SELECT 'kpis_daily' AS mart,
           coalesce(sum(COLUMNS('^total_|_applications$|^confirmed_|^exposure_')), 0)::DECIMAL(22, 2)
    FROM {{kpis_daily}}
    UNION ALL BY NAME
    SELECT 'risk_band_analysis' AS mart, coalesce(sum(COLUMNS('^(total|approved|rejected)_')), 0)::DECIMAL(22, 2)
    FROM {{risk_band_analysis}}
    UNION ALL BY NAME
    SELECT 'fraud_monitoring' AS mart, coalesce(sum(COLUMNS('^total_|confirmed_fraud')), 0)::DECIMAL(22, 2)
    FROM {{fraud_monitoring}}
)
SELECT mart, measure, mart_value, direct_value, (mart_value - direct_value)::DECIMAL(22, 2) AS difference
FROM (UNPIVOT marts ON COLUMNS(* EXCLUDE mart) INTO NAME measure VALUE mart_value)
JOIN (UNPIVOT (SELECT coalesce(COLUMNS(*), 0)::DECIMAL(22, 2) FROM direct)
      ON COLUMNS(*) INTO NAME measure VALUE direct_value)
USING (measure)
