"""Derived columns computed from the fields of a single application."""

from loanloom.functions.arithmetic import safe_divide
from loanloom.functions.sql import first_matching_label, in_clause

COUNTRY = "Brasil"

# The states of each of Brazil's five regions.
STATES_BY_REGION = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}

# The acquisition channels of each channel group.
CHANNELS_BY_GROUP = {
    "mobile_app": ("app_android", "app_ios"),
    "web": ("web",),
    "partner": ("parceiro",),
    "messaging": ("whatsapp",),
}

REGION = first_matching_label(
    {name: f"uf {in_clause(states)}" for name, states in STATES_BY_REGION.items()},
    "Desconhecida",
)
CHANNEL_GROUP = first_matching_label(
    {
        name: f"channel {in_clause(channels)}"
        for name, channels in CHANNELS_BY_GROUP.items()
    },
    "other",
)

# Decision status label, plus 0/1 flags that reporting tools can sum.
DECISION_FLAGS = {
    "decision_status": first_matching_label(
        {"approved": "approved", "rejected": "NOT approved"}, "unknown"
    ),
    "approved_flag": "IF(approved, 1, 0)",
    "default_90d_flag": "IF(default_90d, 1, 0)",
    "fraud_confirmed_flag": "IF(fraud_confirmed, 1, 0)",
}

AFFORDABILITY_RATIOS = {
    "requested_amount_to_income": safe_divide(
        "requested_amount", "monthly_income", 18, 4
    ),
    "installment_to_income": safe_divide(
        "estimated_installment", "monthly_income", 18, 4
    ),
}

# Only approved, non-fraudulent loans with a known outcome provide a valid default label.
ELIGIBLE_FOR_DEFAULT_MODEL = (
    "(approved <=> true AND default_90d IS NOT NULL AND fraud_confirmed <=> false)"
)
ELIGIBLE_FOR_FRAUD_MODEL = "(fraud_confirmed IS NOT NULL)"
