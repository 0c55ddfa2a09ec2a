"""Performance monitoring and fairness auditing for the decision models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, sort_array

from loanloom.analytics.monitoring import compute_auc_ks
from loanloom.analytics.segments import group_by_protected_attributes, with_impact_ratio
from loanloom.functions.derived import (
    ELIGIBLE_FOR_DEFAULT_MODEL,
    ELIGIBLE_FOR_FRAUD_MODEL,
)
from loanloom.functions.sql import to_aliased_columns
from loanloom.models.risk import DEFAULT, FRAUD
from loanloom.operators.joins import with_size_stats, join_one_to_one
from loanloom.plans.outcomes import winning_events, with_findings

VERSION_COLUMNS = [f"{risk.model_table}_version" for risk in (DEFAULT, FRAUD)]


def monitor_models(
    decisions_df: DataFrame,
    staged_df: DataFrame,
    events_df: DataFrame,
    fact_df: DataFrame,
) -> DataFrame:
    """Compute calibration and AUC by ``model``, ``model_version`` and month, using the latest known outcomes.

    Applications in ``fact_df`` are excluded because the models may have been trained on them.
    """
    out_of_sample_df = join_one_to_one(
        staged_df,
        fact_df.select("application_id").distinct(),
        ["application_id"],
        "left_anti",
    )
    outcome_exprs = {
        DEFAULT: f"IF({ELIGIBLE_FOR_DEFAULT_MODEL}, default_90d, NULL)",
        FRAUD: f"IF({ELIGIBLE_FOR_FRAUD_MODEL}, fraud_confirmed, NULL)",
    }
    stack_args = ", ".join(
        f"'{risk.name}', {risk.model_table}_version, {risk.probability}, {outcome_exprs[risk]}"
        for risk in outcome_exprs
    )
    scores_df = (
        with_findings(out_of_sample_df, winning_events(events_df))
        .join(decisions_df, "application_id")
        .selectExpr(
            "trunc(application_date, 'month') AS month_start",
            f"stack({len(outcome_exprs)}, {stack_args}) AS (model, model_version, probability, outcome)",
        )
    )
    scores_df = with_size_stats(scores_df)
    group_columns = ["model", "model_version", "month_start"]
    calibration_metrics = {
        "scored": "count(*)",
        "labelled": "count(outcome)",
        "positives": "count_if(outcome)",
        "observed_rate": "avg(int(outcome))",
        "mean_probability": "avg(probability) FILTER (WHERE outcome IS NOT NULL)",
        "brier_score": "avg(pow(probability - int(outcome), 2))",
    }
    auc_df = compute_auc_ks(
        scores_df.filter("outcome IS NOT NULL"),
        "-probability",
        "outcome",
        group_columns,
    )
    return (
        scores_df.groupBy(*group_columns)
        .agg(*to_aliased_columns(calibration_metrics))
        .join(auc_df.select(*group_columns, "auc"), group_columns, "left")
    )


def audit_fairness(decisions_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Summarize decisions by gender, marital status and age, overall and for repaid and defaulted loans.

    Equal approval rates among repaid loans (equal opportunity) indicate that a gap in overall approval
    reflects risk rather than group membership.
    """
    is_approved = "decision = 'approve'"
    outcome_conditions = {
        "repaid": f"{ELIGIBLE_FOR_DEFAULT_MODEL} AND NOT default_90d",
        "defaulted": f"{ELIGIBLE_FOR_DEFAULT_MODEL} AND default_90d",
    }
    metrics = {
        "applications": "count(*)",
        "approvals": f"count_if({is_approved})",
        "reviews": "count_if(decision = 'manual_review')",
        "rejections": "count_if(decision = 'reject')",
        "approval_rate": f"avg(int({is_approved}))",
        **{
            f"{name}_loans": f"count_if({condition})"
            for name, condition in outcome_conditions.items()
        },
        **{
            f"{name}_approval_rate": f"avg(int({is_approved})) FILTER (WHERE {condition})"
            for name, condition in outcome_conditions.items()
        },
    }
    joined_df = staged_df.join(decisions_df, "application_id")
    grouped = group_by_protected_attributes(
        joined_df,
        "decision",
        "approved",
        "default_90d",
        "fraud_confirmed",
        *VERSION_COLUMNS,
    )
    version_aggregations = [
        array_join(sort_array(collect_set(name)), ",").alias(name)
        for name in VERSION_COLUMNS
    ]
    return with_impact_ratio(
        grouped.agg(*to_aliased_columns(metrics), *version_aggregations)
    )
