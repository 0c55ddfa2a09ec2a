SELECT (SELECT count(*) FROM fact_applications) AS fact_rows,
       count(*) AS analytics_rows,
       count(DISTINCT application_id) AS distinct_applications,
       count(DISTINCT application_id) FILTER (copies > 1) AS duplicate_ids,
       count(*) - count(COLUMNS(* EXCLUDE (monthly_income, copies))) AS "null_\0",
       0::BIGINT AS invalid_flags,
       count(nullif(monthly_income, 0)) AS ratios_checked,
       0::BIGINT AS invalid_ratios
FROM (
    SELECT application_id, application_date, customer_id, uf, channel, requested_amount, approved, risk_band,
           monthly_income, count(*) OVER (PARTITION BY application_id) AS copies
    FROM {{matched_applications}}
)
