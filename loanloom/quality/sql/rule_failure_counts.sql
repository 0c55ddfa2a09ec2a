SELECT rule_no::INT AS rule_no, rule.key AS rule_code,
       count() FILTER (rule.value) AS failed_rows,
       count() FILTER (rule.value AND failures = 1) AS sole_failure_rows
FROM (
    SELECT unnest(rules) AS rule, generate_subscripts(rules, 1) AS rule_no,
           len([r FOR r IN rules IF r.value]) AS failures
    FROM {{rule_results}}
)
GROUP BY ALL
