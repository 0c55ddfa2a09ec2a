"""The 42 fields of a loan application.

This list is the single source of truth for table schemas, text parsing, quality rules and model features.
"""

from dataclasses import dataclass
from typing import Literal

from loanloom.functions.sql import in_clause

Case = Literal["upper", "lower"]


@dataclass(frozen=True)
class Field:
    """Definition of an application field.

    ``allowed`` completes the SQL predicate ``<name> ...`` that a valid value satisfies. ``levels`` lists
    the values of a categorical field, and ``case`` is the letter case its text is normalized to.
    """

    name: str
    stored_type: str
    allowed: str | None = None
    levels: tuple[str, ...] = ()
    case: Case | None = None
    max_length: int | None = None

    @property
    def kind(self) -> str:
        """The stored type without its precision: string, int, decimal, date or boolean."""
        return self.stored_type.partition("(")[0]

    @property
    def digits(self) -> tuple[int, int]:
        """The precision and scale of a decimal field."""
        precision, scale = (
            self.stored_type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        return int(precision), int(scale)

    @property
    def is_numeric(self) -> bool:
        return self.kind in ("int", "decimal")


def _categorical_field(
    name: str, max_length: int, levels: str, case: Case = "lower"
) -> Field:
    values = tuple(levels.split())
    return Field(name, "string", in_clause(values), values, case, max_length)


# The fields in source file order, with their stored types and allowed values.
FIELDS = (
    Field("application_id", "string", max_length=30),
    Field("customer_id", "string", max_length=30),
    Field("application_date", "date"),
    Field("uf", "string", r"RLIKE r'^[A-Z]{2}\z'", case="upper", max_length=2),
    _categorical_field("channel", 50, "app_android app_ios web parceiro whatsapp"),
    Field("age", "int", "BETWEEN 18 AND 80"),
    _categorical_field("gender", 20, "F M NA", case="upper"),
    _categorical_field(
        "education", 50, "fundamental medio superior_incompleto superior pos_graduacao"
    ),
    _categorical_field(
        "employment_type",
        50,
        "clt autonomo mei servidor_publico desempregado aposentado",
    ),
    Field("months_employed", "int", ">= 0"),
    Field("monthly_income", "decimal(12,2)", "> 0"),
    Field("bank_relationship_months", "int", ">= 0"),
    _categorical_field(
        "marital_status", 30, "solteiro casado divorciado uniao_estavel viuvo"
    ),
    Field("dependents", "int", ">= 0"),
    _categorical_field(
        "housing_status", 50, "alugado proprio_quitado proprio_financiado familia outro"
    ),
    Field("credit_history_months", "int", ">= 0"),
    Field("previous_loans", "int", ">= 0"),
    Field("previous_defaults", "int", ">= 0"),
    Field("bureau_inquiries_90d", "int", ">= 0"),
    Field("open_credit_lines", "int", ">= 0"),
    Field("credit_utilization", "decimal(6,3)", "BETWEEN 0 AND 1"),
    Field("delinquency_12m", "int", ">= 0"),
    Field("avg_payment_delay_days", "decimal(12,2)", ">= 0"),
    Field("monthly_existing_debt", "decimal(12,2)", ">= 0"),
    Field("requested_amount", "decimal(12,2)", "> 0"),
    _categorical_field(
        "loan_purpose",
        50,
        "capital_giro consumo renegociacao educacao saude reforma veiculo emergencia",
    ),
    Field("term_months", "int", "> 0"),
    Field("estimated_installment", "decimal(12,2)", "> 0"),
    Field("debt_to_income", "decimal(6,3)", "BETWEEN 0 AND 2.5"),
    Field("digital_behavior_score", "decimal(5,2)", "BETWEEN 0 AND 100"),
    Field("device_age_months", "int", ">= 0"),
    Field("email_age_months", "int", ">= 0"),
    Field("phone_verified", "boolean"),
    Field("document_consistency", "boolean"),
    Field("ip_risk_score", "decimal(5,2)", "BETWEEN 0 AND 100"),
    Field("credit_score_internal", "int", "BETWEEN 250 AND 950"),
    _categorical_field("risk_band", 1, "A B C D E", case="upper"),
    Field("approved", "boolean"),
    Field("approved_amount", "decimal(12,2)", ">= 0"),
    Field("interest_rate_monthly", "decimal(6,4)", "BETWEEN 0 AND 1"),
    Field("default_90d", "boolean"),
    Field("fraud_confirmed", "boolean"),
)

FIELDS_BY_NAME = {field.name: field for field in FIELDS}
FIELD_NAMES = tuple(FIELDS_BY_NAME)

OUTCOMES = ("default_90d", "fraud_confirmed")
RISK_BANDS = FIELDS_BY_NAME["risk_band"].levels

CUSTOMER_ATTRIBUTES = (
    "age",
    "gender",
    "education",
    "employment_type",
    "months_employed",
    "monthly_income",
    "marital_status",
    "dependents",
    "housing_status",
    "bank_relationship_months",
    "credit_history_months",
)
CREDIT_PROFILE_FIELDS = (
    "previous_loans",
    "previous_defaults",
    "bureau_inquiries_90d",
    "open_credit_lines",
    "credit_utilization",
    "delinquency_12m",
    "avg_payment_delay_days",
    "monthly_existing_debt",
    "debt_to_income",
)


def fields_between(first: str, last: str) -> tuple[str, ...]:
    """Return the field names from ``first`` to ``last`` inclusive, in file order."""
    return FIELD_NAMES[FIELD_NAMES.index(first) : FIELD_NAMES.index(last) + 1]


DIGITAL_SIGNALS = fields_between("digital_behavior_score", "ip_risk_score")
REQUEST_FIELDS = fields_between("requested_amount", "estimated_installment")
LOAN_FIELDS = (
    *REQUEST_FIELDS,
    *fields_between("credit_score_internal", "fraud_confirmed"),
)

# Fields available before an application is scored or decided.
PRE_DECISION_FIELDS = fields_between("uf", "ip_risk_score")
