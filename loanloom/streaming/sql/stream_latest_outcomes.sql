SELECT application_id,
       last(outcome_value ORDER BY reported_at, event_id) FILTER (outcome_type = 'default_90d') AS default_90d,
       last(outcome_value ORDER BY reported_at, event_id) FILTER (outcome_type = 'fraud_confirmed') AS fraud_confirmed,
       count(DISTINCT event_id) AS event_count,
       max(reported_at) AS last_reported_at
FROM outcome_events
WHERE outcome_type IN ('default_90d', 'fraud_confirmed') AND COLUMNS(*) IS NOT NULL
GROUP BY application_id
