WITH resolved AS (
    SELECT application_id,
           (SELECT min(customer_key) FROM dim_customer d WHERE d.customer_id = s.customer_id) AS customer_key,
           (SELECT min(location_key) FROM dim_location d WHERE d.uf = s.uf) AS location_key,
           (SELECT min(channel_key) FROM dim_channel d WHERE d.channel = s.channel) AS channel_key,
           (SELECT min(credit_profile_key) FROM {{stored_credit_profiles}}
            WHERE stored_credit IS NOT DISTINCT FROM credit) AS credit_profile_key,
           (SELECT min(digital_risk_key) FROM {{stored_digital_profiles}}
            WHERE stored_digital IS NOT DISTINCT FROM digital) AS digital_risk_key,
           (SELECT min(date_key) FROM dim_date WHERE full_date = application_date) AS date_key
    FROM {{staged_profiles}} s
)
SELECT *, list_count([*COLUMNS('_key$')]) = 6 AS loaded FROM resolved
