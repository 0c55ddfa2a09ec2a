WITH faults AS (
    SELECT count(DISTINCT application_id) FILTER (copies > 1) AS duplicate_ids,
           count() FILTER (customer_key NOT IN (SELECT customer_key FROM dim_customer)) AS orphan_customer,
           count() FILTER (location_key NOT IN (SELECT location_key FROM dim_location)) AS orphan_location,
           count() FILTER (channel_key NOT IN (SELECT channel_key FROM dim_channel)) AS orphan_channel,
           count() FILTER (credit_profile_key NOT IN (SELECT credit_profile_key FROM dim_credit_profile))
               AS orphan_credit_profile,
           count() FILTER (digital_risk_key NOT IN (SELECT digital_risk_key FROM dim_digital_risk))
               AS orphan_digital_profile,
           count() FILTER (date_key NOT IN (SELECT date_key FROM dim_date)) AS orphan_date,
           count() FILTER (requested_amount <= 0) AS invalid_requested_amount,
           count() FILTER (approved_amount > requested_amount) AS invalid_approved_amount,
           count() FILTER (NOT regexp_full_match(risk_band, '[A-E]')) AS invalid_risk_band,
           count() FILTER (credit_score_internal < 250 OR credit_score_internal > 950) AS invalid_score,
           count() FILTER (date_key <> strftime(application_date, '%Y%m%d')::BIGINT) AS invalid_date_key
    FROM (SELECT *, count(*) OVER (PARTITION BY application_id) AS copies FROM fact_applications)
),
counted AS (
    SELECT (SELECT count(*) FROM staged_applications) AS staging_rows,
           (SELECT count(*) FROM fact_applications) AS fact_rows,
           (SELECT count(*) FROM dim_customer) AS customers,
           (SELECT count(*) FROM dim_location) AS locations,
           (SELECT count(*) FROM dim_channel) AS channels,
           (SELECT count(*) FROM dim_credit_profile) AS credit_profiles,
           (SELECT count(*) FROM dim_digital_risk) AS digital_profiles,
           (SELECT count(*) FROM dim_date) AS calendar_days,
           *
    FROM faults
)
SELECT *, staging_rows = fact_rows AND greatest(*COLUMNS('^(duplicate|orphan|invalid)_')) = 0 AS passed FROM counted
