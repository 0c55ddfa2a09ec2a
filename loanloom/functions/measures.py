"""Credit measure definitions shared by all marts, reports and streams.

"Rejected" here means a declined application, not a quarantined row. An unknown decision is neither
approved nor rejected, and defaults are counted only for approved applications.
"""

from loanloom.functions.arithmetic import mean, sum_money, percent

# Rate name -> (numerator count, denominator count).
RATES = {
    "approval_rate_pct": ("approved_applications", "total_applications"),
    "rejection_rate_pct": ("rejected_applications", "total_applications"),
    "default_rate_90d_pct": (
        "defaulted_approved_applications",
        "approved_applications",
    ),
    "fraud_rate_pct": ("confirmed_fraud_cases", "total_applications"),
}

# Application fields used to compute the measures.
MEASURED_FIELDS = (
    "requested_amount",
    "approved",
    "approved_amount",
    "default_90d",
    "fraud_confirmed",
    "credit_score_internal",
    "debt_to_income",
    "credit_utilization",
    "phone_verified",
    "document_consistency",
    "ip_risk_score",
    "digital_behavior_score",
)

_COUNTS = {
    "total_applications": "count(*)",
    "approved_applications": "count_if(approved)",
    "rejected_applications": "count_if(NOT approved)",
    "defaulted_approved_applications": "count_if(approved AND default_90d)",
    "confirmed_fraud_cases": "count_if(fraud_confirmed)",
    "unverified_phone_cases": "count_if(NOT phone_verified)",
    "inconsistent_document_cases": "count_if(NOT document_consistency)",
}

_MEASURES = {
    **_COUNTS,
    **{
        rate: percent(_COUNTS[numerator], _COUNTS[denominator])
        for rate, (numerator, denominator) in RATES.items()
    },
    "total_requested_amount": "sum(requested_amount)",
    "total_approved_amount": sum_money("approved_amount", where="approved"),
    "exposure_default_90d": sum_money(
        "approved_amount", where="approved AND default_90d"
    ),
    "requested_amount_confirmed_fraud": sum_money(
        "requested_amount", where="fraud_confirmed"
    ),
    "approved_exposure_confirmed_fraud": sum_money(
        "approved_amount", where="approved AND fraud_confirmed"
    ),
    "avg_requested_amount": mean("requested_amount", 12, 2),
    "avg_approved_amount": mean("approved_amount", 12, 2, where="approved"),
    "avg_credit_score": mean("credit_score_internal", 12, 2),
    "avg_debt_to_income": mean("debt_to_income", 7, 4),
    "avg_credit_utilization": mean("credit_utilization", 7, 4),
    "avg_ip_risk_score": mean("ip_risk_score", 5, 2),
    "max_ip_risk_score": "max(ip_risk_score)",
    "avg_digital_behavior_score": mean("digital_behavior_score", 5, 2),
}


def measure_expressions(*names: str) -> dict[str, str]:
    """Return the named measures as aggregate expressions over application rows."""
    return {name: _MEASURES[name] for name in names}


def rates_from_counts(*names: str) -> dict[str, str]:
    """Return the named rates, computed from pre-aggregated count columns named after their measures."""
    return {name: percent(*RATES[name]) for name in names}
