SELECT application_id, customer_id,
       count(*) OVER (PARTITION BY customer_id, application_date) - 1 AS same_day_applications,
       count(*) OVER recent AS prior_applications_30d,
       count() FILTER (NOT approved) OVER recent AS prior_declines_30d,
       coalesce(sum(requested_amount) OVER recent, 0)::DECIMAL(22, 2) AS prior_requested_30d,
       (application_date - max(application_date) OVER earlier)::INT AS days_since_previous
FROM staged_applications
WINDOW by_day AS (PARTITION BY customer_id ORDER BY application_date),
       recent AS (by_day RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
       earlier AS (by_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
