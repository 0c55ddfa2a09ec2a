-- Typed rows with the 49 rules in order, each as its code and whether it fires.
WITH counted AS (
    SELECT *,
           count(application_id) OVER (PARTITION BY application_id) > 1 AS repeated,
           count(application_id) OVER (PARTITION BY application_id, batch_id) > 1 AS repeated_in_batch,
           [{key: 'invalid_' || field.key, value: field.value IS NOT TRUE} FOR field IN map_entries(allowed)] AS fields
    FROM {{field_verdicts}}
)
SELECT * EXCLUDE (fields), flatten([
    map_entries(MAP {
        'missing_application_id': application_id IS NULL,
        'duplicate_application_id': repeated,
        'missing_customer_id': customer_id IS NULL,
        'missing_source_file': source_file IS NULL,
        'missing_raw_ingested_at': ingested_at IS NULL}),
    fields[:16],
    map_entries(MAP {'defaults_greater_than_previous_loans': previous_defaults > previous_loans}),
    fields[17:37],
    map_entries(MAP {
        'approved_amount_greater_than_requested': approved_amount > requested_amount,
        'approved_application_without_amount': approved AND approved_amount <= 0,
        'rejected_application_with_approved_amount': NOT approved AND approved_amount <> 0}),
    fields[38:]
]) AS rules
FROM counted
