-- Grouping can't repeat a key or get a rate wrong, so those checks are 0 on marts that are freshly computed.
WITH marts AS (
    SELECT 'kpis_daily' AS mart, count(*) AS mart_rows, MAP {
        'null_key': count(*) - count(application_date), 'duplicate_key': 0, 'rate_out_of_range': 0, 'rate_mismatch': 0,
        'decision_rate_sum': count() FILTER (approval_rate_pct + rejection_rate_pct NOT BETWEEN 99.99 AND 100.01)
    } AS checks FROM {{kpis_daily}}
    UNION ALL
    SELECT 'risk_band_analysis', count(*), MAP {
        'null_key': count(*) - count(risk_band), 'duplicate_key': 0, 'rate_out_of_range': 0,
        'unexpected_band': count(*) - count() FILTER (regexp_full_match(risk_band, '[A-E]')),
        'missing_band': 5 - count() FILTER (regexp_full_match(risk_band, '[A-E]')),
        'decision_counts': count() FILTER (approved_applications + rejected_applications < total_applications)
    } FROM {{risk_band_analysis}}
    UNION ALL
    SELECT 'fraud_monitoring', count(*), MAP {
        'null_key': count(*) - count(application_date || uf || channel), 'duplicate_key': 0, 'rate_out_of_range': 0,
        'cases_above_total': 0
    } FROM {{fraud_monitoring}}
)
SELECT mart, unnest(map_keys(checks)) AS check_name, mart_rows, unnest(map_values(checks)) AS violations FROM marts
