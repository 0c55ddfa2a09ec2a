SELECT DISTINCT event_id, application_id, customer_id, approved_amount, outcome_type, reported_at,
       (reported_at::DATE - application_date)::INT AS days_to_report
FROM staged_applications JOIN outcome_events USING (application_id)
WHERE approved AND outcome_value AND outcome_type IN ('default_90d', 'fraud_confirmed')
  AND days_to_report BETWEEN 0 AND 120
