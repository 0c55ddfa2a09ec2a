-- One row for each staged application and pre-decision field.
WITH features AS (
    SELECT column_name AS feature, regexp_matches(column_type, 'INTEGER|DECIMAL') AS is_numeric
    FROM (DESCRIBE SELECT * EXCLUDE (
        staging_record_id, application_id, customer_id, application_date, credit_score_internal, risk_band, approved,
        approved_amount, interest_rate_monthly, default_90d, fraud_confirmed, source_file, raw_ingested_at,
        staging_loaded_at) FROM staged_applications)
),
texts AS (SELECT staging_record_id AS id, COLUMNS(*)::VARCHAR FROM staged_applications)
SELECT id AS staging_record_id, feature, is_numeric, text, if(is_numeric, TRY_CAST(text AS DOUBLE), NULL) AS number
FROM (FROM texts UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE id))))
JOIN features USING (feature)
