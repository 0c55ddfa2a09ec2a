SELECT count(*) AS raw_rows,
       count() FILTER (reason IS NULL) AS valid_rows,
       count(reason) AS rejected_rows,
       valid_rows + rejected_rows AS processed_rows,
       raw_rows = processed_rows AS reconciled,
       valid_rows - count(DISTINCT application_id) FILTER (reason IS NULL) AS duplicate_ids,
       count() FILTER (reason IS NULL AND monthly_income <= 0) AS invalid_income,
       count() FILTER (reason IS NULL AND requested_amount <= 0) AS invalid_requested_amount,
       reconciled AND duplicate_ids + invalid_income + invalid_requested_amount = 0 AS passed
FROM {{judged_rows}}
