-- Typed rows with a verdict on fields 3 to 42: true if allowed, false if not, null if blank or malformed.
SELECT *, MAP {
    'application_date': application_date = application_date,
    'uf': regexp_full_match(uf, '[A-Z]{2}'),
    'channel': channel IN ('app_android', 'app_ios', 'web', 'parceiro', 'whatsapp'),
    'age': age BETWEEN 18 AND 80,
    'gender': gender IN ('F', 'M', 'NA'),
    'education': education IN ('fundamental', 'medio', 'superior_incompleto', 'superior', 'pos_graduacao'),
    'employment_type': employment_type IN ('clt', 'autonomo', 'mei', 'servidor_publico', 'desempregado', 'aposentado'),
    'months_employed': months_employed >= 0,
    'monthly_income': monthly_income > 0,
    'bank_relationship_months': bank_relationship_months >= 0,
    'marital_status': marital_status IN ('solteiro', 'casado', 'divorciado', 'uniao_estavel', 'viuvo'),
    'dependents': dependents >= 0,
    'housing_status': housing_status IN ('alugado', 'proprio_quitado', 'proprio_financiado', 'familia', 'outro'),
    'credit_history_months': credit_history_months >= 0,
    'previous_loans': previous_loans >= 0,
    'previous_defaults': previous_defaults >= 0,
    'bureau_inquiries_90d': bureau_inquiries_90d >= 0,
    'open_credit_lines': open_credit_lines >= 0,
    'credit_utilization': credit_utilization BETWEEN 0 AND 1,
    'delinquency_12m': delinquency_12m >= 0,
    'avg_payment_delay_days': avg_payment_delay_days >= 0,
    'monthly_existing_debt': monthly_existing_debt >= 0,
    'requested_amount': requested_amount > 0,
    'loan_purpose': loan_purpose IN ('capital_giro', 'consumo', 'renegociacao', 'educacao', 'saude', 'reforma',
                                     'veiculo', 'emergencia'),
    'term_months': term_months > 0,
    'estimated_installment': estimated_installment > 0,
    'debt_to_income': debt_to_income BETWEEN 0 AND 2.5,
    'digital_behavior_score': digital_behavior_score BETWEEN 0 AND 100,
    'device_age_months': device_age_months >= 0,
    'email_age_months': email_age_months >= 0,
    'phone_verified': phone_verified IN (true, false),
    'document_consistency': document_consistency IN (true, false),
    'ip_risk_score': ip_risk_score BETWEEN 0 AND 100,
    'credit_score_internal': credit_score_internal BETWEEN 250 AND 950,
    'risk_band': risk_band IN ('A', 'B', 'C', 'D', 'E'),
    'approved': approved IN (true, false),
    'approved_amount': approved_amount >= 0,
    'interest_rate_monthly': interest_rate_monthly BETWEEN 0 AND 1,
    'default_90d': default_90d IN (true, false),
    'fraud_confirmed': fraud_confirmed IN (true, false)
} AS allowed,
MAP {
    'monthly_income': abs(monthly_income) >= 9999999999.995,
    'credit_utilization': abs(credit_utilization) >= 999.9995,
    'avg_payment_delay_days': abs(avg_payment_delay_days) >= 9999999999.995,
    'monthly_existing_debt': abs(monthly_existing_debt) >= 9999999999.995,
    'requested_amount': abs(requested_amount) >= 9999999999.995,
    'estimated_installment': abs(estimated_installment) >= 9999999999.995,
    'debt_to_income': abs(debt_to_income) >= 999.9995,
    'digital_behavior_score': abs(digital_behavior_score) >= 999.995,
    'ip_risk_score': abs(ip_risk_score) >= 999.995,
    'approved_amount': abs(approved_amount) >= 9999999999.995,
    'interest_rate_monthly': abs(interest_rate_monthly) >= 99.99995
} AS overflows
FROM {{typed_rows}}
