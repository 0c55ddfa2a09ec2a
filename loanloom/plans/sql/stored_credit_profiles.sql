SELECT credit_profile_key, struct_pack(*COLUMNS(* EXCLUDE credit_profile_key)) AS stored_credit FROM dim_credit_profile
