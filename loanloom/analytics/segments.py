"""Approval and risk metrics by region, channel and customer segment."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from loanloom.functions.arithmetic import sum_counts, sum_money
from loanloom.functions.measures import measure_expressions, rates_from_counts
from loanloom.functions.sql import to_aliased_columns
from loanloom.marts.definitions import join_dimensions
from loanloom.operators.joins import lookup_join, with_size_stats
from loanloom.operators.totals import add_running_totals
from loanloom.schema.star import CHANNEL, CUSTOMER, FACT, LOCATION
from loanloom.sources.tables import Tables

_QUARTILE_SOURCE_COLUMNS = {
    "income_quartile": "monthly_income",
    "history_quartile": "credit_history_months",
}

# Minimum number of decided applications for a group to qualify as the impact ratio's reference group.
MIN_BENCHMARK_APPLICATIONS = 30


def aggregate_by_region_and_channel(tables: Tables) -> DataFrame:
    """Aggregate volume, customer counts and rates by region and channel. ``level`` identifies subtotal rows."""
    aggs = {
        "level": "elt(int(grouping_id()) + 1, 'region_channel', 'region', 'channel', 'total')",
        **measure_expressions("total_applications"),
        "total_customers": "count(DISTINCT customer_key)",
        **measure_expressions(
            "approval_rate_pct", "default_rate_90d_pct", "fraud_rate_pct"
        ),
        "total_requested_amount": sum_money("requested_amount"),
        **measure_expressions("total_approved_amount"),
    }
    joined_df = join_dimensions(tables[FACT], tables, [LOCATION, CHANNEL])
    return (
        joined_df.cube("region", "channel")
        .agg(*to_aliased_columns(aggs))
        .selectExpr("level", "* EXCEPT (level)")
    )


def aggregate_by_customer_segment(tables: Tables) -> DataFrame:
    """Compute approval and default rates by income quartile, employment type and credit history quartile."""
    customers_df = tables[CUSTOMER.table]
    count_cols = (
        "total_applications",
        "approved_applications",
        "defaulted_approved_applications",
    )
    activity_df = (
        tables[FACT]
        .groupBy(CUSTOMER.key)
        .agg(
            *to_aliased_columns(
                measure_expressions(*count_cols, "total_approved_amount")
            )
        )
    )
    aggs = {"customers": "count(*)", **{name: sum_counts(name) for name in count_cols}}
    aggs["total_approved_amount"] = sum_money("total_approved_amount")
    segment_cols = ("income_quartile", "employment_type", "history_quartile")
    rate_cols = to_aliased_columns(
        rates_from_counts("approval_rate_pct", "default_rate_90d_pct")
    )
    return (
        customers_df.select(
            CUSTOMER.key,
            "employment_type",
            *to_aliased_columns(_quartile_expressions(customers_df)),
        )
        .join(activity_df, CUSTOMER.key, "left")
        .groupBy(*segment_cols)
        .agg(*to_aliased_columns(aggs))
        .select(
            *segment_cols,
            "customers",
            "total_applications",
            "approved_applications",
            *rate_cols,
            "total_approved_amount",
        )
    )


def _quartile_expressions(customers_df: DataFrame) -> dict[str, str]:
    """Build SQL expressions that assign exact quartiles using their lower bounds, without splitting ties."""
    counts_df = (
        customers_df.select(
            to_aliased_columns(
                {
                    name: f"CAST({column} AS decimal(12,2))"
                    for name, column in _QUARTILE_SOURCE_COLUMNS.items()
                }
            )
        )
        .unpivot([], None, "name", "value")
        .filter("value IS NOT NULL")
        .groupBy("name", "value")
        .agg(count("*").alias("n"))
    )
    lower_bounds = (
        add_running_totals(counts_df, "value", {"so_far": "n"}, within=["name"])
        .groupBy("name", expr("1 + (4 * (so_far - n)) div all_so_far AS quartile"))
        .agg(F.min("value").alias("start"))
        .collect()
    )
    quartile_exprs = dict.fromkeys(_QUARTILE_SOURCE_COLUMNS, "int(NULL)")
    for name, quartile, lower_bound in sorted(lower_bounds):
        quartile_exprs[name] = (
            f"IF({_QUARTILE_SOURCE_COLUMNS[name]} >= {lower_bound}, {quartile}, {quartile_exprs[name]})"
        )
    return quartile_exprs


def aggregate_by_protected_group(staging_df: DataFrame) -> DataFrame:
    """Compute approval, interest and default rates and the impact ratio by gender, marital status and age."""
    aggs = {
        "applications": "count(*)",
        "approval_rate": "count_if(approved) / count(*)",
        "avg_interest_rate": "avg(IF(approved, double(interest_rate_monthly), NULL))",
        "default_rate": "avg(IF(approved, int(default_90d), NULL))",
    }
    grouped = group_by_protected_attributes(
        staging_df.filter("approved IS NOT NULL"),
        "approved",
        "interest_rate_monthly",
        "default_90d",
    )
    return with_impact_ratio(grouped.agg(*to_aliased_columns(aggs)))


def group_by_protected_attributes(df: DataFrame, *measure_cols: str) -> GroupedData:
    """Unpivot gender, marital status and age decade, then group by ``attribute`` and ``group_value``."""
    with_decade_df = df.withColumn("age_decade", expr("string(10 * floor(age / 10))"))
    attributes = ["gender", "marital_status", "age_decade"]
    unpivoted_df = with_decade_df.unpivot(
        list(measure_cols), attributes, "attribute", "group_value"
    )
    return unpivoted_df.groupBy("attribute", "group_value")


def with_impact_ratio(groups_df: DataFrame) -> DataFrame:
    """Insert ``impact_ratio`` after ``approval_rate``, relative to the attribute's highest eligible group rate."""
    groups_df = with_size_stats(groups_df)
    is_eligible = (
        f"group_value IS NOT NULL AND applications >= {MIN_BENCHMARK_APPLICATIONS}"
    )
    reference_df = groups_df.groupBy("attribute").agg(
        expr(f"max(IF({is_eligible}, approval_rate, NULL)) AS best_rate")
    )
    insert_at = groups_df.columns.index("approval_rate") + 1
    return lookup_join(
        groups_df, reference_df, ["attribute"], "inner", spread_by="group_value"
    ).selectExpr(
        *groups_df.columns[:insert_at],
        "try_divide(approval_rate, best_rate) AS impact_ratio",
        *groups_df.columns[insert_at:],
    )
