SELECT digital_risk_key, struct_pack(*COLUMNS(* EXCLUDE digital_risk_key)) AS stored_digital FROM dim_digital_risk
