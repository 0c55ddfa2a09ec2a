WITH tests AS (
    SELECT MAP {
        'not_null': MAP {
            'application_id': application_id IS NULL, 'customer_id': customer_id IS NULL,
            'application_date': application_date IS NULL, 'source_file': source_file IS NULL,
            'raw_ingested_at': ingested_at IS NULL},
        'unique': MAP {'application_id': repeated},
        'length': MAP {
            'application_id': length(application_id) > 30, 'customer_id': length(customer_id) > 30,
            'uf': length(uf) > 2, 'channel': length(channel) > 50, 'gender': length(gender) > 20,
            'education': length(education) > 50, 'employment_type': length(employment_type) > 50,
            'marital_status': length(marital_status) > 30, 'housing_status': length(housing_status) > 50,
            'loan_purpose': length(loan_purpose) > 50, 'risk_band': length(risk_band) > 1},
        'precision': overflows
    } AS by_type
    FROM {{rule_results}}
),
per_type AS (SELECT unnest(map_entries(by_type)) AS kind FROM tests),
per_column AS (SELECT kind.key AS constraint_type, unnest(map_entries(kind.value)) AS test FROM per_type)
SELECT constraint_type, test.key AS column_name, count() FILTER (test.value) AS violations FROM per_column GROUP BY ALL
