"""Interpretable baseline default model: logistic regression on nine standardized credit profile features."""

from pyspark.sql import DataFrame

from loanloom.functions.derived import ELIGIBLE_FOR_DEFAULT_MODEL
from loanloom.functions.sql import to_aliased_columns, quoted
from loanloom.marts.definitions import join_dimensions
from loanloom.models.scorecard import Scorecard, fit_scorecard
from loanloom.models.terms import standardized_terms
from loanloom.schema.fields import CREDIT_PROFILE_FIELDS
from loanloom.schema.star import CREDIT_PROFILE, FACT
from loanloom.sources.scratch import materialize, temporary_tables
from loanloom.sources.tables import Tables
from loanloom.sources.warehouse import Warehouse

BASELINE_MODEL_TABLE = "baseline_default_model"
BASELINE_MONITORING_TABLE = "baseline_monitoring"

# The weights are interpreted directly, so even the smallest must converge.
_TOLERANCE = 1e-9


def train_baseline(warehouse: Warehouse, star_tables: Tables) -> Scorecard:
    """Fit the baseline on the matured loans in the star schema, save it, and return the saved model.

    Training requires both defaulted and repaid loans. Otherwise the model has no terms and the
    reports in this module are empty.
    """
    with temporary_tables(warehouse.spark):
        matured_df = join_dimensions(
            star_tables[FACT].filter(ELIGIBLE_FOR_DEFAULT_MODEL),
            star_tables,
            [CREDIT_PROFILE],
        )
        training_df = materialize(
            matured_df.select("default_90d", *CREDIT_PROFILE_FIELDS)
        )
        model = fit_scorecard(
            training_df,
            "default_90d",
            standardized_terms(training_df, CREDIT_PROFILE_FIELDS),
            _TOLERANCE,
        )
    model.save(warehouse, BASELINE_MODEL_TABLE)
    return Scorecard.load(warehouse, BASELINE_MODEL_TABLE)


def _empty_if_untrained(model: Scorecard, df: DataFrame) -> DataFrame:
    return df if model.terms else df.filter("false")


def describe_weights(warehouse: Warehouse, model: Scorecard) -> DataFrame:
    """Return each term's weight with the mean and standard deviation used to standardize it."""
    return _empty_if_untrained(model, warehouse[BASELINE_MODEL_TABLE]).selectExpr(
        "feature AS term",
        "centre AS feature_mean",
        "scale AS feature_stddev",
        "weight",
        "training_rows",
    )


def score_applications(model: Scorecard, staged_df: DataFrame) -> DataFrame:
    """Return each application's default probability, missing feature count and model version."""
    missing_count_expr = " + ".join(
        f"int({name} IS NULL)" for name in CREDIT_PROFILE_FIELDS
    )
    return _empty_if_untrained(model, staged_df).selectExpr(
        "application_id",
        "application_date",
        f"{model.probability} AS default_probability",
        f"{missing_count_expr} AS missing_features",
        f"{quoted(model.version)} AS model_version",
    )


def explain_scores(model: Scorecard, staged_df: DataFrame) -> DataFrame:
    """Rank each application's features by log-odds contribution, sorting within the row to avoid a shuffle."""
    reason_structs = [
        f"struct(-({contribution}), {quoted(term.feature)}, {term.expression})"
        for term, contribution in zip(model.terms, model.contributions)
    ]
    reasons_type = (
        "array<struct<relief: double, feature: string, standardized_value: double>>"
    )
    return (
        _empty_if_untrained(model, staged_df)
        .selectExpr(
            "application_id",
            f"{model.probability} AS default_probability",
            f"sort_array(CAST(array({', '.join(reason_structs)}) AS {reasons_type})) AS reasons",
        )
        .selectExpr(
            "application_id",
            "default_probability",
            "posexplode_outer(reasons) AS (position, reason)",
        )
        .selectExpr(
            "application_id",
            "reason.feature",
            "reason.standardized_value",
            "0 - reason.relief AS contribution",
            "default_probability",
            "position + 1 AS reason_rank",
        )
    )


def monitor_baseline(
    model: Scorecard, staged_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Compute calibration and Brier score by month, channel and gender on out-of-sample loans."""
    slices = {
        "month": "date_format(application_date, 'yyyy-MM')",
        "channel": "channel",
        "gender": "gender",
    }
    metrics = {
        "loans": "count(*)",
        "defaults": "count_if(default_90d)",
        "mean_probability": "avg(probability)",
        "brier_score": "avg(pow(probability - int(default_90d), 2))",
    }
    return (
        _empty_if_untrained(model, staged_df.filter(ELIGIBLE_FOR_DEFAULT_MODEL))
        .join(
            fact_df.select("application_id").distinct(), "application_id", "left_anti"
        )
        .select(
            "default_90d",
            *to_aliased_columns({"probability": model.probability, **slices}),
        )
        .unpivot(
            ["default_90d", "probability"], list(slices), "slice_type", "slice_value"
        )
        .groupBy("slice_type", "slice_value")
        .agg(*to_aliased_columns(metrics))
    )
