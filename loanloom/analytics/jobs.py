"""Job entry points that build analytics reports from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.analytics import (
    exploration,
    features,
    fraud,
    monitoring,
    portfolio,
    segments,
    sketches,
)
from loanloom.operators.correlation import compute_correlations
from loanloom.schema.star import FACT
from loanloom.schema.tables import OUTCOME_EVENTS, RAW, STAGING
from loanloom.sources.warehouse import Warehouse, open_tables


def portfolio_kpis_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report monthly customer counts, volumes, average interest rate and portfolio growth.

    One row per month. Portfolio size is the cumulative approved amount, because repayment data is unavailable.
    """
    return portfolio.compute_monthly_growth(open_tables(spark, tables_dir)[FACT])


def expected_loss(
    spark: SparkSession,
    tables_dir: str,
    loss_given_default: float = portfolio.LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Compute the expected loss for each approved loan whose default outcome is still unknown.

    One row per open loan. Expected loss is approved amount * observed band default rate * loss given default.
    """
    return portfolio.compute_expected_losses(
        open_tables(spark, tables_dir)[FACT], loss_given_default
    )


def risk_adjusted_return(
    spark: SparkSession,
    tables_dir: str,
    loss_given_default: float = portfolio.LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Rank segments by 90-day interest income net of default losses, as a share of principal.

    One row per employment type, risk band and loan purpose, over loans with a known outcome. Ties share a rank.
    """
    return portfolio.rank_segments_by_return(
        open_tables(spark, tables_dir), loss_given_default
    )


def approval_cutoff_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the trade-off between approval rate and default risk at each internal score cutoff.

    One row per score, covering the applications at or above it. Defaults are only observed for approved loans,
    so selection bias understates the risk at low cutoffs.
    """
    return portfolio.compute_cutoff_curve(open_tables(spark, tables_dir)[FACT])


def rolling_risk_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each channel's approval, default and fraud rates over the trailing 30 days.

    One row per channel and calendar day. Rates are computed from window totals, not by averaging daily rates.
    """
    return portfolio.compute_rolling_indicators(open_tables(spark, tables_dir)[STAGING])


def outcome_vintage_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report cumulative defaults by days on book for each monthly vintage.

    One row per month and loan age from 30 to 180 days, so recent vintages can be compared with older ones. A loan
    counts as defaulted from its first default report, even if that report was later reversed.
    """
    tables = open_tables(spark, tables_dir)
    return portfolio.compute_vintage_curves(tables[STAGING], tables[OUTCOME_EVENTS])


def kpis_by_channel_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report volume, approval, default and fraud KPIs by region and channel, with subtotals.

    One row per region and channel, plus region subtotals, channel subtotals and a grand total.
    """
    return segments.aggregate_by_region_and_channel(open_tables(spark, tables_dir))


def customer_segment_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare approval and default rates across income, employment and credit history segments.

    One row per segment of the customer dimension. Income and credit history are binned into exact quartiles.
    """
    return segments.aggregate_by_customer_segment(open_tables(spark, tables_dir))


def approval_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare approval, interest and default rates across gender, age and marital status groups.

    One row per attribute and group. The impact ratio divides a group's approval rate by the highest eligible rate.
    """
    return segments.aggregate_by_protected_group(
        open_tables(spark, tables_dir)[STAGING]
    )


def fraud_by_digital_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the fraud rate and the share of fraud declined for each combination of digital signals.

    One row per phone verification status, document consistency result and 20-point IP risk score band.
    """
    return fraud.aggregate_by_digital_profile(open_tables(spark, tables_dir))


def application_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute customer velocity features as of each application date.

    One row per application: other same-day applications, days since the previous application date, and the
    application count, decline count and requested amount over the preceding 30 days.
    """
    return fraud.compute_velocity_features(open_tables(spark, tables_dir)[STAGING])


def risk_factor_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the information value of each pre-decision field as a predictor of default.

    One row per field, computed over approved, non-fraudulent loans with a known outcome.
    """
    return features.compute_information_values(open_tables(spark, tables_dir)[STAGING])


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric pre-decision fields to identify redundant features.

    One row per pair, computed over applications where both values are non-null.
    """
    return compute_correlations(
        open_tables(spark, tables_dir)[STAGING], features.NUMERIC_FIELDS
    )


def score_discrimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor how well the internal score discriminates between defaulted and repaid loans.

    One row per quarter with the exact AUC and Kolmogorov-Smirnov statistic.
    """
    return monitoring.compute_quarterly_auc_ks(open_tables(spark, tables_dir)[FACT])


def population_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor monthly drift in staged applications, using the fact table as the baseline.

    One row per month and monitored feature with its population stability index (PSI). A PSI of 0 means no drift.
    """
    tables = open_tables(spark, tables_dir)
    return monitoring.compute_monthly_psi(tables[FACT], tables[STAGING])


def risk_band_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report risk band transitions for returning customers and the default rate after each transition.

    One row per pair of bands observed on a customer's consecutive application dates.
    """
    return monitoring.compute_band_migration(open_tables(spark, tables_dir)[STAGING])


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a HyperLogLog sketch per month and channel, then merge the sketches to estimate distinct customers.

    One row per month and channel, plus subtotals for each and a grand total. Null marks a rolled-up dimension.
    """
    sketches_df = sketches.build_customer_sketches(
        open_tables(spark, tables_dir)[STAGING]
    )
    with Warehouse.in_scratch(spark).transaction() as transaction:
        return sketches.roll_up_customer_sketches(
            transaction.replace(sketches.CUSTOMER_SKETCHES_TABLE, sketches_df)
        )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate percentiles of income, requested amount, debt-to-income and credit utilization by risk band.

    One row per band, measure and percentile. Each estimate is an observed value within 0.1% of the target rank.
    """
    return sketches.estimate_quantiles_by_band(open_tables(spark, tables_dir)[STAGING])


def approx_frequent_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy-hitter customer ids in the raw applications, such as placeholder or abused ids.

    One row per id that accounts for roughly 0.4% or more of the rows.
    """
    return sketches.find_frequent_customers(open_tables(spark, tables_dir)[RAW])


def application_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each field of the staged applications: completeness, cardinality and most frequent value.

    One row for each of the 42 fields. Numeric fields also get exact range, quartiles, mean and standard deviation.
    """
    return exploration.profile_fields(open_tables(spark, tables_dir)[STAGING])
