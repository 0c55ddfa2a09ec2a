-- Every row is judged within its batch. Those without a batch id must also have both outcomes, as in a full refresh.
WITH judged AS (
    SELECT *, batch_reason IS NULL AND (batch_id IS NOT NULL OR default_90d IS NOT NULL AND fraud_confirmed IS NOT NULL)
              AS is_valid
    FROM {{judged_rows}}
),
winners AS (
    SELECT * FROM judged
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC, batch_id DESC NULLS LAST) = 1
),
layers AS (
    SELECT batch_id, is_valid FROM judged
    UNION ALL BY NAME
    SELECT batch_id, requested_amount, approved_amount,
           first(monthly_income) OVER (PARTITION BY customer_id ORDER BY application_date DESC, application_id DESC) AS income
    FROM winners
)
SELECT batch_id,
       count(is_valid) AS raw_rows,
       count() FILTER (is_valid) AS valid_rows,
       count() FILTER (NOT is_valid) AS rejected_rows,
       valid_rows - count(income) AS superseded_rows,
       count(income) AS fact_rows,
       coalesce(sum(requested_amount), 0)::DECIMAL(22, 2) AS requested_total,
       coalesce(sum(income), 0)::DECIMAL(22, 2) AS income_total,
       count() FILTER (requested_amount <= 0 OR approved_amount > requested_amount) AS faulty_rows,
       faulty_rows = 0 AS passed
FROM layers
GROUP BY batch_id
