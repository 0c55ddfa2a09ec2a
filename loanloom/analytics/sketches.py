"""Approximate aggregations that use mergeable sketches to avoid a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from loanloom.functions.parsing import clean_text
from loanloom.functions.sql import to_aliased_columns
from loanloom.operators.frequent import frequent_values

CUSTOMER_SKETCHES_TABLE = "customer_sketches"

# 2^14 registers: 8 KB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14

QUANTILE_MEASURES = (
    "monthly_income",
    "requested_amount",
    "debt_to_income",
    "credit_utilization",
)
PERCENTILES = (1, 25, 50, 75, 95, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def build_customer_sketches(staging_df: DataFrame) -> DataFrame:
    """Compute the application count and a HyperLogLog sketch of customer ids for each month and channel."""
    aggs = {
        "applications": "count(*)",
        "customers": f"hll_sketch_agg(xxhash64(customer_id), {_LOG_REGISTERS})",
    }
    return staging_df.groupBy(
        trunc("application_date", "month").alias("month_start"), "channel"
    ).agg(*to_aliased_columns(aggs))


def roll_up_customer_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers over a month/channel cube. Null marks a rolled-up dimension."""
    aggs = {
        "applications": "sum(applications)",
        "customers_estimate": "hll_sketch_estimate(hll_union_agg(customers))",
    }
    return sketches_df.cube("month_start", "channel").agg(*to_aliased_columns(aggs))


def estimate_quantiles_by_band(staging_df: DataFrame) -> DataFrame:
    """Estimate percentiles of income, requested amount, debt-to-income and credit utilization by risk band."""
    fractions_expr = (
        f"array({', '.join(str(percentile / 100) for percentile in PERCENTILES)})"
    )
    aggs = {
        name: f"""struct(count({name}) AS value_count,
                         percentile_approx(double({name}), {fractions_expr}, {_RANK_ACCURACY}) AS estimates)"""
        for name in QUANTILE_MEASURES
    }
    return (
        staging_df.groupBy("risk_band")
        .agg(*to_aliased_columns(aggs))
        .unpivot("risk_band", list(aggs), "measure", "summary")
        .selectExpr(
            "risk_band",
            "measure",
            "summary.value_count",
            "posexplode(summary.estimates) AS (n, estimate)",
        )
        .selectExpr(
            "risk_band",
            "measure",
            f"array{PERCENTILES}[n] AS percentile",
            "value_count",
            "CAST(estimate AS decimal(13,3)) AS estimate",
        )
    )


def find_frequent_customers(
    raw_df: DataFrame, min_share: float = 0.004, max_error: float = 0.0005
) -> DataFrame:
    """Find heavy-hitter customer ids, such as placeholders, that appear in roughly ``min_share`` or more of rows."""
    return frequent_values(
        raw_df, clean_text("customer_id"), min_share, max_error
    ).withColumnRenamed("value", "customer_id")
