"""Credit decisioning: apply business rules first, then the fraud and default models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.arithmetic import percent
from loanloom.functions.dates import UTC_NOW
from loanloom.functions.derived import DECISION_FLAGS
from loanloom.functions.measures import measure_expressions
from loanloom.functions.sql import (
    any_of,
    double_literal,
    first_matching_label,
    to_aliased_columns,
    quoted,
)
from loanloom.marts.definitions import build_point_in_time_dataset
from loanloom.models.risk import DEFAULT, FRAUD
from loanloom.models.scorecard import Scorecard
from loanloom.quality.rules import is_disallowed
from loanloom.schema.fields import FIELDS_BY_NAME, PRE_DECISION_FIELDS
from loanloom.sources.warehouse import Warehouse

DECISIONS_TABLE = "credit_decisions"


@dataclass(frozen=True)
class DecisionThresholds:
    """Probabilities at or above which an application is rejected or sent for manual review."""

    reject_fraud: float = 0.5
    reject_default: float = 0.3
    review_fraud: float = 0.1
    review_default: float = 0.15


def apply_policy(scored_df: DataFrame, thresholds: DecisionThresholds) -> DataFrame:
    """Add ``decision`` and ``reason`` columns. Requires the pre-decision fields and both probabilities."""
    reason_conditions = {
        "incomplete": any_of(f"{name} IS NULL" for name in PRE_DECISION_FIELDS),
        "ineligible": any_of(
            is_disallowed(FIELDS_BY_NAME[name])
            for name in ("age", "monthly_income", "requested_amount")
        ),
        "fraud_risk": f"fraud_probability >= {double_literal(thresholds.reject_fraud)}",
        "default_risk": f"default_probability >= {double_literal(thresholds.reject_default)}",
        "borderline": (
            f"fraud_probability >= {double_literal(thresholds.review_fraud)}"
            f" OR default_probability >= {double_literal(thresholds.review_default)}"
        ),
    }
    decision_conditions = {
        "approve": "reason = 'clear'",
        "manual_review": "reason IN ('incomplete', 'borderline')",
    }
    return scored_df.selectExpr(
        "*", f"{first_matching_label(reason_conditions, 'clear')} AS reason"
    ).selectExpr(
        "*", f"{first_matching_label(decision_conditions, 'reject')} AS decision"
    )


def decide_applications(
    warehouse: Warehouse,
    staged_df: DataFrame,
    thresholds: DecisionThresholds = DecisionThresholds(),
) -> DataFrame:
    """Score point-in-time features with the saved models, apply the policy, and append to the decisions table."""
    models = {
        risk: Scorecard.load(warehouse, risk.model_table) for risk in (FRAUD, DEFAULT)
    }
    scored_df = build_point_in_time_dataset(staged_df).selectExpr(
        "*",
        *(
            f"{model.probability} AS {risk.probability}"
            for risk, model in models.items()
        ),
    )
    decisions_df = apply_policy(scored_df, thresholds).selectExpr(
        "application_id",
        FRAUD.probability,
        DEFAULT.probability,
        "decision",
        "reason",
        *(
            f"{quoted(model.version)} AS {risk.model_table}_version"
            for risk, model in models.items()
        ),
        f"{quoted(repr(thresholds))} AS policy",
        f"{UTC_NOW} AS decided_at",
    )
    with warehouse.transaction() as transaction:
        return transaction.append(DECISIONS_TABLE, decisions_df)


def compute_swap_sets(decisions_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Aggregate volumes and observed losses by recorded decision and new decision.

    Previously approved loans that would now be rejected show a policy's avoided losses and lost volume.
    Declined applications have no repayment outcome, so their default rate is unknown.
    """
    matured_count_expr = "count_if(approved AND default_90d IS NOT NULL)"
    default_count_expr = "count_if(approved AND default_90d)"
    metrics = {
        **measure_expressions("total_applications", "total_requested_amount"),
        "matured_loans": matured_count_expr,
        "defaults": default_count_expr,
        "default_rate_pct": percent(default_count_expr, matured_count_expr),
        **measure_expressions("exposure_default_90d", "confirmed_fraud_cases"),
    }
    joined_df = staged_df.join(
        decisions_df.selectExpr("application_id", "decision AS new_decision"),
        "application_id",
    )
    recorded_decision = expr(DECISION_FLAGS["decision_status"]).alias(
        "recorded_decision"
    )
    return joined_df.groupBy(recorded_decision, "new_decision").agg(
        *to_aliased_columns(metrics)
    )
