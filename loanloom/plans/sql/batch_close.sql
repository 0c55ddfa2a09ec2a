WITH active AS (
    SELECT *, CASE
        WHEN (raw_rows = valid_rows::HUGEINT + rejected_rows) IS NOT TRUE THEN
            concat('Falha de reconciliação RAW/STAGING: raw=', raw_rows, ', valid=', valid_rows,
                   ', rejected=', rejected_rows)
        WHEN (valid_rows = fact_rows) IS NOT TRUE THEN
            concat('Falha de reconciliação STAGING/FACT: valid=', valid_rows, ', fact=', fact_rows)
    END AS fault
    FROM batch_control
    WHERE status = 'running'
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY started_at DESC, batch_id DESC) = 1
)
SELECT batch_id, pipeline_name, if(fault IS NULL, 'completed', 'failed') AS status, COLUMNS('_rows$'),
       fault AS error_message
FROM active
