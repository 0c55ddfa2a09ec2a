WITH days AS (
    SELECT unnest(generate_series(min(application_date), max(application_date), INTERVAL 1 DAY))::DATE AS d
    FROM staged_applications
)
SELECT * FROM dim_date WHERE date_key NOT IN (SELECT strftime(d, '%Y%m%d')::BIGINT FROM days)
UNION ALL
SELECT strftime(d, '%Y%m%d')::BIGINT, d, day(d)::INT, month(d)::INT, monthname(d), quarter(d)::INT, year(d)::INT,
       week(d)::INT, isodow(d)::INT, dayname(d), isodow(d) > 5
FROM days
