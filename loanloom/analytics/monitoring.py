"""Model monitoring: score discrimination, population drift and risk band migration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, lit, trunc

from loanloom.functions.arithmetic import mean, percent
from loanloom.functions.derived import ELIGIBLE_FOR_DEFAULT_MODEL
from loanloom.functions.measures import measure_expressions
from loanloom.functions.sql import double_literal, to_aliased_columns, in_clause
from loanloom.operators.joins import with_size_stats
from loanloom.operators.totals import add_running_totals
from loanloom.operators.versions import latest_per_key
from loanloom.schema.fields import RISK_BANDS
from loanloom.schema.star import CUSTOMER_RECENCY

# Features monitored for drift, mapped to their binning expressions.
DRIFT_BINS = {
    "credit_score_internal": "floor(credit_score_internal / 50)",
    "requested_amount": "floor(requested_amount / 5000)",
    "term_months": "term_months",
    "risk_band": "risk_band",
    "loan_purpose": "loan_purpose",
}

# Lower bound on a bin's share, to avoid log(0) when the bin is missing from one distribution.
MIN_BIN_SHARE = 0.0001


def compute_auc_ks(
    df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact ``auc`` and ``ks`` per group, where lower scores predict that ``label_col`` is true.

    Uses running totals of per-score counts to avoid pairwise row comparisons.
    """
    per_score_df = df.groupBy(*group_cols, expr(f"{score_col} AS score")).agg(
        *to_aliased_columns(
            {
                "own_bad": f"count_if({label_col})",
                "own_good": f"count_if(NOT {label_col})",
            }
        )
    )
    cumulative_df = add_running_totals(
        per_score_df, "score", {"bad": "own_bad", "good": "own_good"}, within=group_cols
    )
    aggs = {
        "observations": "sum(own_bad + own_good)",
        "positives": "sum(own_bad)",
        "auc": "try_divide(sum(own_good * (bad - own_bad / 2)), double(max(all_bad)) * max(all_good))",
        "ks": "max(abs(try_divide(bad, all_bad) - try_divide(good, all_good)))",
    }
    return cumulative_df.groupBy(*group_cols).agg(*to_aliased_columns(aggs))


def compute_quarterly_auc_ks(fact_df: DataFrame) -> DataFrame:
    """Compute quarterly AUC and KS for the internal score as a predictor of default."""
    loans_df = fact_df.filter(
        f"{ELIGIBLE_FOR_DEFAULT_MODEL} AND credit_score_internal IS NOT NULL AND application_date IS NOT NULL"
    )
    with_quarter_df = loans_df.withColumn(
        "quarter_start", trunc("application_date", "quarter")
    )
    metrics_df = compute_auc_ks(
        with_quarter_df, "credit_score_internal", "default_90d", ["quarter_start"]
    )
    return metrics_df.withColumnsRenamed(
        {"observations": "loans", "positives": "defaults"}
    )


def compute_monthly_psi(baseline_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) against a baseline for each month and feature.

    To avoid cross joining months with baseline bins, PSI is first computed as if every baseline bin were
    empty for the month, then corrected for the bins actually observed.
    """
    min_share = double_literal(MIN_BIN_SHARE)

    def build_psi_term(share: str) -> str:
        return f"({share} - expected) * ln({share} / expected)"

    # Each row falls in exactly one bin per feature, so the row count can be derived from the bin counts.
    row_count = expr(f"sum(n) div {len(DRIFT_BINS)}")
    baseline_counts_df = _count_bins(baseline_df)
    baseline_share = greatest(
        col("n") / baseline_counts_df.select(row_count).scalar(), lit(MIN_BIN_SHARE)
    )
    expected_df = baseline_counts_df.select(
        "feature", "bin", baseline_share.alias("expected")
    )
    empty_month_psi_df = expected_df.groupBy("feature").agg(
        expr(f"sum({build_psi_term(min_share)}) AS if_empty")
    )

    monthly_df = _count_bins(
        staging_df.withColumn("month_start", trunc("application_date", "month")),
        "month_start",
    )
    observed_share = f"greatest(n / applications, {min_share})"
    return (
        monthly_df.join(
            monthly_df.groupBy("month_start").agg(row_count.alias("applications")),
            "month_start",
        )
        .join(expected_df, ["feature", "bin"], "left")
        .fillna({"expected": MIN_BIN_SHARE})
        .groupBy("month_start", "feature", "applications")
        .agg(
            expr(
                f"sum({build_psi_term(observed_share)} - {build_psi_term(min_share)}) AS correction"
            )
        )
        .join(empty_month_psi_df, "feature", "left")
        .selectExpr(
            "month_start",
            "feature",
            "applications",
            "abs(if_empty + correction) AS stability_index",
        )
    )


def _count_bins(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per feature and bin. Bins are wrapped in single-element arrays to make joins null-safe."""
    bin_cols = to_aliased_columns(
        {
            feature: f"array(string({expression}))"
            for feature, expression in DRIFT_BINS.items()
        }
    )
    binned_df = df.select(*group_cols, *bin_cols).unpivot(
        list(group_cols), list(DRIFT_BINS), "feature", "bin"
    )
    return with_size_stats(
        binned_df.groupBy(*group_cols, "feature", "bin").agg(count("*").alias("n"))
    )


def compute_band_migration(staging_df: DataFrame) -> DataFrame:
    """Aggregate risk band transitions between each customer's consecutive application dates.

    Applications are deduplicated to the latest per customer and day, limiting each window partition to one row
    per calendar day. ``share_pct`` is a transition's share of all transitions from the same source band.
    """
    rated_df = staging_df.filter(f"risk_band {in_clause(RISK_BANDS)}")
    applications_df = rated_df.select(
        "customer_id", *CUSTOMER_RECENCY, "risk_band", "approved", "default_90d"
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY application_date)"
    aggs = {
        "moves": "count(*)",
        "avg_days_between": mean("days_between", 9, 1),
        **measure_expressions("default_rate_90d_pct"),
    }
    return (
        latest_per_key(
            applications_df, ["customer_id", "application_date"], CUSTOMER_RECENCY
        )
        .selectExpr(
            "*",
            f"lag(risk_band) {customer_window} AS from_band",
            f"datediff(application_date, lag(application_date) {customer_window}) AS days_between",
        )
        .filter("from_band IS NOT NULL")
        .groupBy("from_band", col("risk_band").alias("to_band"))
        .agg(*to_aliased_columns(aggs))
        .selectExpr(
            "from_band",
            "to_band",
            "moves",
            f"{percent('moves', 'sum(moves) OVER (PARTITION BY from_band)')} AS share_pct",
            "avg_days_between",
            "default_rate_90d_pct",
        )
    )
