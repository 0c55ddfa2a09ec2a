-- What each customer was like at the end of each day on which they applied.
SELECT customer_id, application_date,
       struct_pack(age, gender, education, employment_type, months_employed, monthly_income, marital_status,
                   dependents, housing_status, bank_relationship_months, credit_history_months) AS attributes
FROM staged_applications
QUALIFY row_number() OVER (
    PARTITION BY customer_id, application_date ORDER BY staging_loaded_at DESC, application_id DESC
) = 1
