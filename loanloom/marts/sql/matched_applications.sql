-- The fact rows whose six keys all match, dated by the calendar.
SELECT * REPLACE (full_date AS application_date),
       if(approved, approved_amount, NULL) AS granted,
       approved AND default_90d AS defaulted
FROM fact_applications NATURAL JOIN dim_date NATURAL JOIN dim_location NATURAL JOIN dim_channel
     NATURAL JOIN dim_customer NATURAL JOIN dim_credit_profile NATURAL JOIN dim_digital_risk
