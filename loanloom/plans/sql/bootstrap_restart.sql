SELECT application_id, customer_id, application_date, uf, channel, risk_band, approved, approved_amount,
       first_value(monthly_income) OVER (PARTITION BY customer_id ORDER BY application_date DESC, application_id DESC)
           AS monthly_income
FROM {{judged_deliveries}}
WHERE reason IS NULL
