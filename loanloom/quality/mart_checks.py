"""Data quality checks for the marts. Each runs directly on its input DataFrames, so it detects corruption in them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.functions.arithmetic import MONEY_TOTAL_TYPE, sum_counts
from loanloom.functions.derived import (
    ELIGIBLE_FOR_DEFAULT_MODEL,
    ELIGIBLE_FOR_FRAUD_MODEL,
)
from loanloom.functions.measures import RATES, measure_expressions
from loanloom.functions.sql import any_of, to_aliased_columns, in_clause, struct_of
from loanloom.marts.definitions import (
    APPLICATION_360,
    FRAUD_MONITORING,
    KPIS_DAILY,
    MARTS,
    RISK_BAND_ANALYSIS,
    TRAINING_DATASET,
    TRAINING_LABELS,
    Mart,
    find_leakage_columns,
)
from loanloom.operators.counters import (
    count_where,
    summarize_uniqueness,
    null_conditions,
    row_counts,
    merge_summaries,
    union_by_name,
)
from loanloom.schema.fields import OUTCOMES, RISK_BANDS

Marts = Mapping[Mart, DataFrame]

_IS_VALID_BAND = f"coalesce(risk_band {in_clause(RISK_BANDS)}, false)"

# Expected values of derived fields are defined independently. A check that reused their expressions could never fail.
_EXPECTED_RATES = {
    rate: f"try_cast((20000 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0) * 0.01 AS decimal(5,2))"
    for rate, (numerator, denominator) in RATES.items()
}
_RATE_MISMATCH = any_of(
    f"NOT ({rate} <=> {expected})" for rate, expected in _EXPECTED_RATES.items()
)

_EXPECTED_FLAGS = {
    "decision_status": "nvl(map(true, 'approved', false, 'rejected')[approved], 'unknown')",
    **{f"{name}_flag": f"nvl(int({name}), 0)" for name in ("approved", *OUTCOMES)},
}
_FLAG_MISMATCHES = {
    f"invalid_{name}": f"NOT ({name} <=> {expected})"
    for name, expected in _EXPECTED_FLAGS.items()
}

# Ratios are rounded to four decimal places, so the tolerance is half a unit in the last place, scaled by income.
_RATIO_AMOUNTS = {
    "requested_amount_to_income": "requested_amount",
    "installment_to_income": "estimated_installment",
}
_RATIO_MISMATCHES = {
    f"invalid_{ratio}": f"abs({ratio} * monthly_income - {amount}) > 0.00005 * abs(monthly_income)"
    for ratio, amount in _RATIO_AMOUNTS.items()
}

# Each count maps to a pair of aggregates: one over the training dataset and one over the applications.
_TRAINING_COUNTS = {
    "training_rows": ("count(*)", "count(*)"),
    "eligible_default_rows": (
        "count_if(eligible_default_model)",
        f"count_if({ELIGIBLE_FOR_DEFAULT_MODEL})",
    ),
    "eligible_fraud_rows": (
        "count_if(eligible_fraud_model)",
        f"count_if({ELIGIBLE_FOR_FRAUD_MODEL})",
    ),
}

_VOLUME_MEASURES = (
    "total_applications",
    "approved_applications",
    "rejected_applications",
    "total_requested_amount",
    "total_approved_amount",
)
_ADDITIVE_MEASURES = {
    KPIS_DAILY: (
        *_VOLUME_MEASURES,
        "defaulted_approved_applications",
        "confirmed_fraud_cases",
        "exposure_default_90d",
    ),
    RISK_BAND_ANALYSIS: _VOLUME_MEASURES,
    FRAUD_MONITORING: (
        "total_applications",
        "confirmed_fraud_cases",
        "requested_amount_confirmed_fraud",
        "approved_exposure_confirmed_fraud",
    ),
}

_MART_SPECIFIC_CHECKS = {
    KPIS_DAILY: {
        "decision_rate_sum": "count_if(abs(approval_rate_pct + rejection_rate_pct - 100) > 0.01)",
        "rate_mismatch": f"count_if({_RATE_MISMATCH})",
    },
    RISK_BAND_ANALYSIS: {
        "unexpected_band": f"count_if(NOT {_IS_VALID_BAND})",
        "missing_band": f"{len(RISK_BANDS)}L - size(collect_set(IF({_IS_VALID_BAND}, risk_band, NULL)))",
        "decision_counts": "count_if(approved_applications + rejected_applications != total_applications)",
    },
    FRAUD_MONITORING: {
        "cases_above_total": "count_if(confirmed_fraud_cases > total_applications)"
    },
}


def check_application_view(fact_df: DataFrame, applications_df: DataFrame) -> DataFrame:
    """Return a one-row summary of missing or duplicate applications, null critical fields and invalid derived fields."""
    conditions = null_conditions(
        "application_id", "application_date", "customer_id", "uf", "channel"
    )
    conditions |= null_conditions("requested_amount", "approved", "risk_band")
    conditions |= {
        "invalid_flags": any_of(_FLAG_MISMATCHES.values()),
        "ratios_checked": "monthly_income != 0",
        "invalid_ratios": any_of(_RATIO_MISMATCHES.values()),
    }
    counts_df = merge_summaries(
        row_counts({"fact_rows": fact_df}),
        summarize_uniqueness(applications_df, "application_id", conditions),
    )
    return counts_df.selectExpr(
        "fact_rows",
        "row_count AS analytics_rows",
        "distinct_ids AS distinct_applications",
        "duplicate_ids",
        *conditions,
    )


def check_derived_fields(applications_df: DataFrame) -> DataFrame:
    """Recompute each derived field and return one row with the mismatch count per field."""
    return count_where(
        applications_df,
        {"applications": "true", **_FLAG_MISMATCHES, **_RATIO_MISMATCHES},
    )


def check_training_dataset(
    applications_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Return a one-row summary of the training dataset's grain, eligibility flags and leakage (post-decision) columns."""
    conditions = {
        "eligible_default_rows": "eligible_default_model",
        "eligible_fraud_rows": "eligible_fraud_model",
        "invalid_default_eligibility": f"eligible_default_model AND NOT {ELIGIBLE_FOR_DEFAULT_MODEL}",
        "invalid_fraud_eligibility": f"eligible_fraud_model AND NOT {ELIGIBLE_FOR_FRAUD_MODEL}",
        "missing_default_eligibility": f"NOT eligible_default_model AND {ELIGIBLE_FOR_DEFAULT_MODEL}",
        "missing_fraud_eligibility": f"NOT eligible_fraud_model AND {ELIGIBLE_FOR_FRAUD_MODEL}",
    }
    return merge_summaries(
        row_counts({"application_360_rows": applications_df}),
        summarize_uniqueness(
            training_df.withColumnsRenamed(TRAINING_LABELS),
            "application_id",
            conditions,
        ),
    ).selectExpr(
        "application_360_rows",
        "row_count AS training_rows",
        "distinct_ids AS distinct_applications",
        "duplicate_ids",
        *conditions,
        f"{len(find_leakage_columns(training_df.columns))}L AS forbidden_columns",
    )


def reconcile_marts(applications_df: DataFrame, marts: Marts) -> DataFrame:
    """Compare each additive measure's mart total with the same measure computed from the applications."""
    return _reconcile(applications_df, marts, _additive_totals())


def reconcile_all_marts(marts: Marts) -> DataFrame:
    """Reconcile the additive measures and training dataset counts against the application view in ``marts``."""
    return _reconcile(
        marts[APPLICATION_360],
        marts,
        _additive_totals() | {TRAINING_DATASET: _TRAINING_COUNTS},
    )


def _additive_totals() -> dict[Mart, dict[str, tuple[str, str]]]:
    return {
        mart: {
            name: (f"sum({name})", direct_expr)
            for name, direct_expr in measure_expressions(*names).items()
        }
        for mart, names in _ADDITIVE_MEASURES.items()
    }


def _reconcile(
    applications_df: DataFrame,
    marts: Marts,
    totals: dict[Mart, dict[str, tuple[str, str]]],
) -> DataFrame:
    def compute_totals(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
        return df.select(
            to_aliased_columns(
                {
                    name: f"CAST(nvl({expr}, 0) AS {MONEY_TOTAL_TYPE})"
                    for name, expr in aggregates.items()
                }
            )
        )

    direct_totals_df = compute_totals(
        applications_df,
        {
            name: exprs[1]
            for measures in totals.values()
            for name, exprs in measures.items()
        },
    )
    mart_totals_dfs = [
        compute_totals(
            marts[mart],
            {f"{mart.name}_{name}": exprs[0] for name, exprs in measures.items()},
        )
        for mart, measures in totals.items()
    ]
    stack_rows = [
        f"'{mart.name}', '{name}', {mart.name}_{name}, {name}"
        for mart, measures in totals.items()
        for name in measures
    ]
    return (
        merge_summaries(direct_totals_df, *mart_totals_dfs)
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (mart, measure, mart_value, direct_value)"
        )
        .selectExpr(
            "*", f"CAST(mart_value - direct_value AS {MONEY_TOTAL_TYPE}) AS difference"
        )
    )


def check_mart_sanity(marts: Marts) -> DataFrame:
    """Count violations of the key and rate checks for each of the three aggregate marts."""
    return union_by_name(
        _check_one_mart(mart, marts[mart]) for mart in _MART_SPECIFIC_CHECKS
    )


def _check_one_mart(mart: Mart, mart_df: DataFrame) -> DataFrame:
    rate_columns = [column for column in mart_df.columns if column.endswith("_pct")]
    checks = {
        "null_key": f"count_if({any_of(f'{column} IS NULL' for column in mart.key)})",
        "duplicate_key": f"count(*) - count(DISTINCT {struct_of(mart.key)})",
        "rate_out_of_range": f"count_if({any_of(f'{rate} NOT BETWEEN 0 AND 100' for rate in rate_columns)})",
        **_MART_SPECIFIC_CHECKS[mart],
    }
    counts_df = mart_df.select(
        to_aliased_columns(
            {"mart": f"'{mart.name}'", "mart_rows": "count(*)", **checks}
        )
    )
    return counts_df.unpivot(
        ["mart", "mart_rows"], list(checks), "check_name", "violations"
    ).select("mart", "check_name", "mart_rows", "violations")


def check_band_coverage(risk_bands_df: DataFrame) -> DataFrame:
    """Summarize the risk mart's band coverage in one row. ``complete`` requires exactly one row per band, A to E."""
    valid_band_count = f"count(DISTINCT IF({_IS_VALID_BAND}, risk_band, NULL))"
    return risk_bands_df.selectExpr(
        "count(*) AS band_rows",
        "count(DISTINCT risk_band) AS distinct_bands",
        "min(risk_band) AS lowest_band",
        "max(risk_band) AS highest_band",
        f"count(*) = {len(RISK_BANDS)} AND {valid_band_count} = {len(RISK_BANDS)} AS complete",
    )


def find_invalid_bands(risk_bands_df: DataFrame) -> DataFrame:
    """Return risk mart rows whose band is null or outside A to E, with their application and approved amount totals."""
    return risk_bands_df.filter(f"NOT {_IS_VALID_BAND}").select(
        "risk_band", "total_applications", "total_approved_amount"
    )


def recompute_daily_rates(daily_df: DataFrame) -> DataFrame:
    """Return each day's published rates, the rates recomputed from its counts, and a ``mismatch`` flag."""
    rate_columns = [
        column
        for rate, expected in _EXPECTED_RATES.items()
        for column in (rate, f"{expected} AS recomputed_{rate}")
    ]
    return daily_df.selectExpr(
        "application_date", *rate_columns, f"{_RATE_MISMATCH} AS mismatch"
    )


def collect_mart_metrics(fact_df: DataFrame, marts: Marts) -> DataFrame:
    """Return one row of release gate metrics, computed in a single pass over each mart.

    ``<mart>_rows`` is a mart's row count, and ``<mart>_applications`` is the number of applications it covers.
    A missing mart is treated as empty.
    """
    summary_dfs = [row_counts({"fact_rows": fact_df})]
    constants = {"views_present": f"{len(marts)}L", "forbidden_columns": "0L"}
    for mart in MARTS:
        application_count = (
            sum_counts("total_applications")
            if mart.group_by
            else "count(DISTINCT application_id)"
        )
        aggregates = {
            f"{mart.name}_rows": "count(*)",
            f"{mart.name}_applications": application_count,
        }
        if mart is RISK_BAND_ANALYSIS:
            aggregates["listed_bands"] = f"count_if({_IS_VALID_BAND})"
        if mart in marts:
            summary_dfs.append(marts[mart].select(to_aliased_columns(aggregates)))
        else:
            constants |= dict.fromkeys(aggregates, "0L")
    if TRAINING_DATASET in marts:
        constants["forbidden_columns"] = (
            f"{len(find_leakage_columns(marts[TRAINING_DATASET].columns))}L"
        )
    return merge_summaries(*summary_dfs).select("*", *to_aliased_columns(constants))


def evaluate_release_checks(metrics_df: DataFrame) -> DataFrame:
    """Evaluate the eleven release gate checks on the output of ``collect_mart_metrics``."""
    application_count = f"{APPLICATION_360.name}_rows"
    checks = {
        "views_present": ("views_present", f"{len(MARTS)}L"),
        "view_rows": (application_count, "fact_rows"),
        "distinct_applications": (
            f"{APPLICATION_360.name}_applications",
            application_count,
        ),
        "daily_applications": (f"{KPIS_DAILY.name}_applications", application_count),
        "risk_applications": (
            f"{RISK_BAND_ANALYSIS.name}_applications",
            application_count,
        ),
        "fraud_applications": (
            f"{FRAUD_MONITORING.name}_applications",
            application_count,
        ),
        "valid_risk_bands": ("listed_bands", f"{len(RISK_BANDS)}L"),
        "unexpected_risk_bands": (
            f"{RISK_BAND_ANALYSIS.name}_rows - listed_bands",
            "0L",
        ),
        "training_rows": (f"{TRAINING_DATASET.name}_rows", application_count),
        "training_distinct_applications": (
            f"{TRAINING_DATASET.name}_applications",
            application_count,
        ),
        "forbidden_columns": ("forbidden_columns", "0L"),
    }
    stack_rows = ", ".join(
        f"'{name}', {observed}, {expected}"
        for name, (observed, expected) in checks.items()
    )
    return metrics_df.selectExpr(
        f"stack({len(checks)}, {stack_rows}) AS (check_name, observed, expected)"
    ).selectExpr("*", "observed = expected AS passed")
