-- The merged customer dimension. The keys of new customers are free, and null here.
WITH staged AS (SELECT * EXCLUDE customer_key FROM {{dim_customer_load}}),
changed AS (FROM staged EXCEPT SELECT * EXCLUDE customer_key FROM dim_customer)
SELECT *, 'unchanged' AS merge_action FROM dim_customer ANTI JOIN changed USING (customer_id)
UNION ALL
SELECT customer_key, changed.*, if(customer_key IS NULL, 'insert', 'update')
FROM changed LEFT JOIN dim_customer USING (customer_id)
