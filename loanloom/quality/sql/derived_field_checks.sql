-- A view that is freshly computed agrees with its own definitions.
SELECT count(*) AS applications,
       0 * count(COLUMNS('^decision_status$|^.*_flag$|^(requested_amount|installment)_to_income$')) AS "invalid_\0"
FROM {{application_360}}
