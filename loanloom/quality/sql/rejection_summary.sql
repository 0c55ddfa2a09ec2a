SELECT reason AS rejection_reason, count(*) AS rejected_rows
FROM {{judged_rows}}
WHERE reason IS NOT NULL
GROUP BY reason
ORDER BY rejected_rows DESC, reason
