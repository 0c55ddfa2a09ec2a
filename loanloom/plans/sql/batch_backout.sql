-- The current versions with all batches, beside those without the batches of failed runs.
WITH versions AS (
    SELECT *, coalesce(batch_id IN (SELECT batch_id FROM batch_control WHERE status = 'failed'), false) AS withdrawn,
           row_number() OVER (PARTITION BY application_id ORDER BY ingested_at DESC, batch_id DESC NULLS LAST) AS place
    FROM {{judged_rows}}
    WHERE batch_reason IS NULL
),
remaining AS (FROM versions WHERE NOT withdrawn QUALIFY place = min(place) OVER (PARTITION BY application_id))
SELECT application_id,
       CASE WHEN NOT former.withdrawn THEN 'kept' WHEN r.place IS NULL THEN 'removed' ELSE 'reverted' END AS backout_action,
       if(former.withdrawn, former.batch_id, NULL) AS withdrawn_batch_id,
       r.batch_id, r.customer_id, r.application_date, r.uf, r.channel, r.bureau_inquiries_90d, r.email_age_months,
       r.requested_amount, r.approved, r.approved_amount, r.default_90d, r.fraud_confirmed
FROM (FROM versions WHERE place = 1) former LEFT JOIN remaining r USING (application_id)
