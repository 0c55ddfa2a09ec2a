WITH judged AS (FROM {{judged_rows}} WHERE application_id IS NOT NULL AND ingested_at IS NOT NULL),
last_failures AS (
    SELECT application_id, rule_code, max(ingested_at) AS failed_at
    FROM (SELECT *, unnest(string_split(batch_reason, '; ')) AS rule_code FROM judged)
    GROUP BY ALL
),
followed AS (
    SELECT *, (SELECT max(ingested_at) FROM judged v WHERE v.application_id = f.application_id AND batch_reason IS NULL)
                  AS valid_at
    FROM last_failures f
)
SELECT rule_code,
       count(*) AS applications,
       count() FILTER (valid_at > failed_at) AS corrected,
       count() FILTER (valid_at <= failed_at) AS outdated,
       count() FILTER (valid_at IS NULL) AS never_loaded,
       (round(1e4 * corrected / applications) / 100)::DECIMAL(5, 2) AS corrected_pct,
       min(failed_at) FILTER (valid_at IS NULL OR valid_at <= failed_at) AS waiting_since
FROM followed
GROUP BY rule_code
