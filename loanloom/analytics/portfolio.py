"""Loan portfolio analytics: growth, returns and expected losses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, trunc

from loanloom.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    sum_money,
    percent,
    safe_divide,
)
from loanloom.functions.measures import measure_expressions, rates_from_counts
from loanloom.functions.sql import double_literal, to_aliased_columns
from loanloom.marts.definitions import join_dimensions
from loanloom.operators.joins import lookup_join, with_size_stats
from loanloom.operators.totals import add_running_totals
from loanloom.schema.star import CUSTOMER, FACT
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import Tables

# Assumed fraction of principal lost when a loan defaults.
LOSS_GIVEN_DEFAULT = 0.45

DAYS_ON_BOOK = (30, 60, 90, 120, 150, 180)


def compute_monthly_growth(fact_df: DataFrame) -> DataFrame:
    """Compute monthly customer counts, volumes, pricing and growth in the cumulative approved amount."""
    additive_aggs = {
        **measure_expressions(
            "total_applications", "total_requested_amount", "total_approved_amount"
        ),
        "rate_total": "sum(IF(approved, interest_rate_monthly, NULL))",
        "rate_count": "count(IF(approved, interest_rate_monthly, NULL))",
    }
    customer_monthly_df = (
        fact_df.filter("application_date IS NOT NULL")
        .groupBy(
            "customer_key", trunc("application_date", "month").alias("month_start")
        )
        .agg(*to_aliased_columns(additive_aggs))
        .selectExpr(
            "*",
            "month_start = min(month_start) OVER (PARTITION BY customer_key) AS is_new",
        )
    )
    monthly_aggs = {
        "total_applications": "sum(total_applications)",
        "total_customers": "count(*)",
        "new_customers": "count_if(is_new)",
        "total_requested_amount": sum_money("total_requested_amount"),
        "total_approved_amount": sum_money("total_approved_amount"),
        "avg_interest_rate_monthly": safe_divide(
            "sum(rate_total)", "sum(rate_count)", 6, 4
        ),
    }
    cumulative_amount_expr = f"CAST(sum(total_approved_amount) OVER (ORDER BY month_start) AS {MONEY_TOTAL_TYPE})"
    growth_expr = percent(
        "total_approved_amount",
        "portfolio_amount - total_approved_amount",
        precision=22,
    )
    return (
        customer_monthly_df.groupBy("month_start")
        .agg(*to_aliased_columns(monthly_aggs))
        .selectExpr("*", f"{cumulative_amount_expr} AS portfolio_amount")
        .selectExpr("*", f"{growth_expr} AS portfolio_growth_pct")
    )


def compute_expected_losses(
    fact_df: DataFrame, loss_given_default: float = LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Compute each open loan's expected loss from the observed default rate of matured loans in its risk band."""
    loans_df = fact_df.filter("approved")
    band_aggs = {
        "matured": "count(*)",
        "default_probability": "count_if(default_90d) / count(*)",
    }
    band_rates_df = with_size_stats(
        loans_df.filter("default_90d IS NOT NULL")
        .groupBy("risk_band")
        .agg(*to_aliased_columns(band_aggs))
    )
    open_loans_df = loans_df.filter("default_90d IS NULL")
    joined_df = lookup_join(
        open_loans_df,
        band_rates_df,
        ["risk_band"],
        nulls_match=True,
        spread_by="application_key",
    )
    return joined_df.selectExpr(
        "application_key",
        "risk_band",
        "approved_amount",
        "coalesce(matured, 0) AS matured_loans",
        "default_probability",
        f"default_probability * {double_literal(loss_given_default)} * double(approved_amount) AS expected_loss",
    )


def rank_segments_by_return(
    tables: Tables, loss_given_default: float = LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Rank segments by three months of simple interest, net of default losses, as a share of principal."""
    loans_df = tables[FACT].filter(
        "approved AND approved_amount > 0 AND interest_rate_monthly IS NOT NULL AND default_90d IS NOT NULL"
    )
    interest_expr = (
        "3 * sum(IF(default_90d, 0, interest_rate_monthly * approved_amount))"
    )
    loss_expr = f"{loss_given_default!r}BD * sum(IF(default_90d, approved_amount, 0))"
    aggs = {
        "loans": "count(*)",
        "principal": sum_money("approved_amount"),
        "interest_income": f"CAST({interest_expr} AS {MONEY_TOTAL_TYPE})",
        "default_loss": f"CAST({loss_expr} AS {MONEY_TOTAL_TYPE})",
    }
    segments_df = materialize(
        join_dimensions(loans_df, tables, [CUSTOMER])
        .groupBy("employment_type", "risk_band", "loan_purpose")
        .agg(*to_aliased_columns(aggs))
        .selectExpr(
            "*",
            f"{percent('interest_income - default_loss', 'principal', precision=9)} AS return_pct",
        )
    )
    tie_counts_df = segments_df.groupBy("return_pct").agg(count("*").alias("tied"))
    ranks_df = add_running_totals(
        tie_counts_df, "return_pct", {"at_least_as_high": "tied"}, descending=True
    ).selectExpr("return_pct", "int(at_least_as_high - tied + 1) AS return_rank")
    return lookup_join(segments_df, ranks_df, ["return_pct"], "inner")


def compute_cutoff_curve(fact_df: DataFrame) -> DataFrame:
    """Compute the volume and observed default risk of applications at or above each internal score cutoff."""
    additive_aggs = {
        "applications": "count(*)",
        "requested": sum_money("requested_amount"),
        "matured_loans": "count_if(approved AND default_90d IS NOT NULL)",
        "defaults": "count_if(approved AND default_90d)",
        "exposure": sum_money("approved_amount", where="approved AND default_90d"),
    }
    scored_df = fact_df.filter("credit_score_internal IS NOT NULL")
    per_score_df = scored_df.groupBy(col("credit_score_internal").alias("cutoff")).agg(
        *to_aliased_columns(
            {f"own_{name}": expression for name, expression in additive_aggs.items()}
        )
    )
    curve_df = add_running_totals(
        per_score_df,
        "cutoff",
        {name: f"own_{name}" for name in additive_aggs},
        descending=True,
    )
    return curve_df.selectExpr(
        "cutoff",
        "applications",
        f"{percent('applications', 'all_applications')} AS pass_rate_pct",
        f"CAST(requested AS {MONEY_TOTAL_TYPE}) AS total_requested_amount",
        "matured_loans",
        "defaults",
        f"CAST(exposure AS {MONEY_TOTAL_TYPE}) AS default_exposure",
        f"{percent('defaults', 'matured_loans')} AS default_rate_pct",
    )


def compute_rolling_indicators(
    staging_df: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute each channel's rates over the trailing ``window_days`` days, filling gaps in its date range."""
    count_aggs = measure_expressions(
        "total_applications",
        "approved_applications",
        "defaulted_approved_applications",
        "confirmed_fraud_cases",
    )
    gap_expr = "datediff(lead(application_date) OVER (PARTITION BY channel ORDER BY application_date), application_date)"
    window = f"OVER (PARTITION BY channel ORDER BY application_date, days_on ROWS {window_days - 1} PRECEDING)"
    rate_exprs = rates_from_counts(
        "approval_rate_pct", "default_rate_90d_pct", "fraud_rate_pct"
    )
    return (
        staging_df.groupBy("channel", "application_date")
        .agg(*to_aliased_columns(count_aggs))
        .selectExpr("*", f"coalesce({gap_expr}, 1) AS days_to_next")
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS days_on")
        .selectExpr(
            "channel",
            "date_add(application_date, days_on) AS as_of_date",
            *(
                f"sum(IF(days_on = 0, {name}, 0)) {window} AS {name}"
                for name in count_aggs
            ),
        )
        .select(
            "channel",
            "as_of_date",
            "total_applications",
            "approved_applications",
            *to_aliased_columns(rate_exprs),
        )
    )


def compute_vintage_curves(staging_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compute cumulative reported defaults per monthly vintage at each loan age in ``DAYS_ON_BOOK``."""
    first_reports_df = (
        events_df.filter("outcome_type = 'default_90d' AND outcome_value")
        .groupBy("application_id")
        .agg(expr("to_date(min(reported_at)) AS reported_on"))
    )
    aggs = {"loans": "count(*)"}
    for age in DAYS_ON_BOOK:
        is_reported = f"datediff(reported_on, application_date) <= {age}"
        aggs[f"defaults_{age}"] = f"count_if({is_reported})"
        aggs[f"exposure_{age}"] = sum_money("approved_amount", where=is_reported)
    stack_args = ", ".join(
        f"{age}, defaults_{age}, exposure_{age}" for age in DAYS_ON_BOOK
    )
    return (
        staging_df.filter("approved")
        .join(first_reports_df, "application_id", "left")
        .groupBy(trunc("application_date", "month").alias("vintage_month"))
        .agg(*to_aliased_columns(aggs))
        .selectExpr(
            "*",
            f"stack({len(DAYS_ON_BOOK)}, {stack_args}) AS (days_on_book, reported_defaults, reported_exposure)",
        )
        .selectExpr(
            "vintage_month",
            "days_on_book",
            "loans",
            "reported_defaults",
            "reported_exposure",
            f"{percent('reported_defaults', 'loans')} AS cumulative_default_pct",
        )
    )
