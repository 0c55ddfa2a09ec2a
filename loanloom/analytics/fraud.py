"""Fraud metrics and application velocity features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.arithmetic import MONEY_TOTAL_TYPE, percent
from loanloom.functions.measures import measure_expressions
from loanloom.functions.sql import to_aliased_columns
from loanloom.marts.definitions import join_dimensions
from loanloom.operators.joins import lookup_join
from loanloom.schema.star import DIGITAL_RISK, FACT
from loanloom.sources.tables import Tables

IP_RISK_BAND_WIDTH = 20
VELOCITY_DAYS = 30


def aggregate_by_digital_profile(tables: Tables) -> DataFrame:
    """Aggregate fraud metrics, including the share of fraud declined, for each combination of digital signals."""
    band_expr = f"int({IP_RISK_BAND_WIDTH} * floor(ip_risk_score / {IP_RISK_BAND_WIDTH})) AS ip_risk_band"
    aggs = {
        **measure_expressions(
            "total_applications", "confirmed_fraud_cases", "fraud_rate_pct"
        ),
        "fraud_detection_rate_pct": percent(
            "count_if(fraud_confirmed AND NOT approved)", "count_if(fraud_confirmed)"
        ),
        **measure_expressions("approved_exposure_confirmed_fraud"),
    }
    joined_df = join_dimensions(tables[FACT], tables, [DIGITAL_RISK])
    return joined_df.groupBy(
        "phone_verified", "document_consistency", expr(band_expr)
    ).agg(*to_aliased_columns(aggs))


def compute_velocity_features(staging_df: DataFrame) -> DataFrame:
    """For each application, summarize the customer's activity on the same day and in the preceding 30 days.

    The window runs over daily aggregates per customer, so even a skewed key such as a placeholder id has at
    most one row per calendar day. This also avoids a pairwise self-join of applications.
    """
    window_spec = "PARTITION BY customer_id ORDER BY unix_date(application_date)"
    lookback_window = (
        f"OVER ({window_spec} RANGE BETWEEN {VELOCITY_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    feature_exprs = {
        "same_day_applications": "total_applications - 1",
        "prior_applications_30d": f"coalesce(sum(total_applications) {lookback_window}, 0)",
        "prior_declines_30d": f"coalesce(sum(rejected_applications) {lookback_window}, 0)",
        "prior_requested_30d": f"CAST(coalesce(sum(total_requested_amount) {lookback_window}, 0) AS {MONEY_TOTAL_TYPE})",
        "days_since_previous": f"datediff(application_date, lag(application_date) OVER ({window_spec}))",
    }
    join_keys = ["customer_id", "application_date"]
    daily_df = (
        staging_df.groupBy(*join_keys)
        .agg(
            *to_aliased_columns(
                measure_expressions(
                    "total_applications",
                    "rejected_applications",
                    "total_requested_amount",
                )
            )
        )
        .select(*join_keys, *to_aliased_columns(feature_exprs))
    )
    applications_df = staging_df.select("application_id", *join_keys)
    return lookup_join(
        applications_df, daily_df, join_keys, "inner", spread_by="application_id"
    ).drop("application_date")
