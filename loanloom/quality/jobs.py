"""Profiling, quality gate and reconciliation jobs that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from loanloom.functions.measures import MEASURED_FIELDS
from loanloom.marts import publishing
from loanloom.marts.definitions import (
    AGGREGATE_MARTS,
    APPLICATION_360,
    KPIS_DAILY,
    RISK_BAND_ANALYSIS,
    TRAINING_DATASET,
    Mart,
    build_application_view,
    drop_orphans,
)
from loanloom.operators.sizes import repartition_small_input
from loanloom.plans.staging import refresh_staging
from loanloom.quality import layer_checks, mart_checks, profiles, reconciliation, rules
from loanloom.schema.fields import OUTCOMES
from loanloom.schema.star import CHANNEL, CUSTOMER, FACT, LOCATION, STAR_TABLES
from loanloom.schema.tables import AUDIT, QUARANTINE, RAW, STAGING
from loanloom.sources.scratch import materialize, compute_and_materialize
from loanloom.sources.warehouse import Snapshot, Warehouse, open_tables

SAMPLE_ROWS = 10


def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the landing table and report whether it would pass the raw quality gate.

    Returns a single row. IDs and dates are profiled as raw strings, exactly as ingested.
    """
    return profiles.profile_raw(open_tables(spark, tables_dir)[RAW])


def typed_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and cast all 42 fields of every raw row, without failing on invalid values.

    Returns one row per raw row. Blank and malformed values become null, decimals have a scale of 18, and no
    validation rules are applied.
    """
    return rules.cast_fields(
        repartition_small_input(open_tables(spark, tables_dir)[RAW])
    )


def conversion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the blank, malformed and castable raw values of each numeric, date and boolean field.

    Returns one row per field with its most frequent malformed value, which usually reveals the upstream error.
    """
    return profiles.profile_conversions(open_tables(spark, tables_dir)[RAW])


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the raw rows that fail each of the 49 rules, and those that fail only that rule.

    Returns one row per rule. The second count is how many more rows would pass validation if the rule were removed.
    """
    return profiles.count_rule_failures(open_tables(spark, tables_dir)[RAW])


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rejected raw rows by their full list of rejection reasons, most frequent first.

    Returns one row per combination of reasons, so the counts sum to the quarantine row count.
    """
    rejection_counts_df = profiles.count_rejections(
        rules.check_rows(open_tables(spark, tables_dir)[RAW])
    )
    return rejection_counts_df.orderBy(desc("rejected_rows"), "rejection_reason")


def quarantine_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, for each rule, the rejected applications that were successfully resubmitted and those still unresolved.

    Returns one row per rejection code. Batches are validated the same way as in an incremental load.
    """
    return compute_and_materialize(
        spark,
        lambda: profiles.summarize_rejection_recovery(
            open_tables(spark, tables_dir)[RAW]
        ),
    )


def duplicate_application_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the IDs that were ingested more than once, distinguishing exact duplicates from conflicting records.

    Returns one row per trimmed ID, with counts of its rows, batches and distinct payloads.
    """
    return profiles.profile_duplicate_ids(open_tables(spark, tables_dir)[RAW])


def staging_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the raw rows that would violate each not-null, uniqueness, length and precision constraint.

    Returns one row per staging table constraint. Parquet does not enforce them, so they are checked with a query.
    """
    return profiles.count_constraint_violations(open_tables(spark, tables_dir)[RAW])


def staging_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh staging, then check that no raw row was lost or duplicated and that the stored values are valid.

    Returns a single row. Lost rows raise an error; amounts rounded to zero are only counted.
    """
    raw_df = open_tables(spark, tables_dir)[RAW]
    with Warehouse.in_scratch(spark).transaction() as transaction:
        refresh_staging(transaction, raw_df)
    return layer_checks.check_staging_refresh(
        raw_df, transaction[STAGING], transaction[QUARANTINE]
    )


def staging_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recheck the stored staging table for duplicate IDs, missing values and critical rule violations.

    Returns a single row of counts, used to detect edits made after the load. Nulls do not count as rule violations.
    """
    return layer_checks.check_stored_staging(open_tables(spark, tables_dir)[STAGING])


def staging_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten earliest staged applications."""
    sorted_df = open_tables(spark, tables_dir)[STAGING].orderBy(
        "application_date", "application_id"
    )
    return sorted_df.select(
        "application_id",
        "application_date",
        "age",
        "monthly_income",
        "requested_amount",
        "approved",
        "default_90d",
        "source_file",
        "staging_loaded_at",
    ).limit(SAMPLE_ROWS)


def fact_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten earliest fact rows with their customer, state and channel."""
    star = open_tables(spark, tables_dir)
    dimensions = (CUSTOMER, LOCATION, CHANNEL)
    sort_columns = (
        asc_nulls_last("application_date"),
        "application_id",
        "application_key",
    )
    sample_df = (
        drop_orphans(star[FACT], star, dimensions)
        .orderBy(*sort_columns)
        .limit(SAMPLE_ROWS)
    )
    for dimension in dimensions:
        sample_df = sample_df.join(star[dimension.table], dimension.key)
    return sample_df.orderBy(*sort_columns).select(
        "application_id",
        "application_date",
        "customer_id",
        "uf",
        "channel",
        "requested_amount",
        "approved",
        *OUTCOMES,
    )


def trusted_gate(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the stored star schema: row count against staging, grain, referential integrity and critical values.

    Returns a single row of counts and an overall pass flag. If ``strict`` is set, a fact row count mismatch raises.
    """
    tables = open_tables(spark, tables_dir)
    return layer_checks.check_star(tables[STAGING], tables, strict)


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the fact table's foreign keys that have no matching dimension row, so that they can be repaired.

    Returns one row per dimension and missing key, with the number of fact rows that reference it.
    """
    return layer_checks.list_orphan_keys(open_tables(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the application IDs that violate the grain of staging, the fact table or the wide application view.

    Returns one row per layer and duplicate ID. The training dataset has the same rows, and duplicates, as the view.
    """
    tables = open_tables(spark, tables_dir)
    layers = {
        "staging": tables[STAGING],
        "fact": tables[FACT],
        "application_360": build_application_view(tables, ()),
    }
    return reconciliation.find_duplicate_applications(layers)


def batch_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the ingested row count in each run's audit record with the raw table.

    Returns one row per ingested batch or incremental run, with its status: match, missing rows, extra rows,
    no recorded count, or no audit record.
    """
    tables = open_tables(spark, tables_dir)
    return reconciliation.reconcile_landing(tables[RAW], tables[AUDIT])


def staging_fact_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the applications that are missing, duplicated or mismatched between staging and the fact table.

    Returns one row per affected application, with the fields that differ. Equal row counts can hide all of these issues.
    """
    tables = open_tables(spark, tables_dir)
    return reconciliation.reconcile_fact(tables[STAGING], tables[FACT])


def _load_marts(star: Snapshot, *marts: Mart) -> dict[Mart, DataFrame]:
    """Read the marts from their user-facing views if published; otherwise build them from the star schema."""
    if schema := publishing.published_schema(star):
        return {mart: star.spark.table(f"{schema}.{mart.view}") for mart in marts}
    return {
        mart: (
            build_application_view(star)
            if mart is APPLICATION_360
            else mart.from_star(star)
        )
        for mart in marts
    }


def _load_mart(spark: SparkSession, tables_dir: str, mart: Mart) -> DataFrame:
    return _load_marts(open_tables(spark, tables_dir), mart)[mart]


def _load_aggregate_marts(star: Snapshot) -> dict[Mart, DataFrame]:
    """Load the three aggregate marts and their source view. If unpublished, they share one materialized star join."""
    if publishing.published_schema(star):
        return _load_marts(star, APPLICATION_360, *AGGREGATE_MARTS)
    dimensions = {
        dimension for mart in AGGREGATE_MARTS for dimension in mart.dimensions
    }
    group_columns = dict.fromkeys(
        column for mart in AGGREGATE_MARTS for column in mart.group_by
    )
    applications_df = materialize(
        build_application_view(star, dimensions).select(
            *group_columns, *MEASURED_FIELDS
        )
    )
    return {APPLICATION_360: applications_df} | {
        mart: mart.build(applications_df) for mart in AGGREGATE_MARTS
    }


def application_360_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the wide application view for missing rows, duplicate IDs, missing values and incorrect derived fields.

    Returns a single row of counts. Fewer rows in the view than in the fact table indicates orphan keys.
    """
    star = open_tables(spark, tables_dir)
    return mart_checks.check_application_view(
        star[FACT], *_load_marts(star, APPLICATION_360).values()
    )


def derived_field_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the decision status, the three flags and the two income ratios, and count mismatches.

    Returns a single row with a mismatch count for each of the six fields.
    """
    return mart_checks.check_derived_fields(
        _load_mart(spark, tables_dir, APPLICATION_360)
    )


def training_dataset_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the grain, the eligibility flags and the data leakage guard of the training dataset.

    Returns a single row of counts. The last five are 0 for a valid dataset.
    """
    marts = _load_marts(
        open_tables(spark, tables_dir), APPLICATION_360, TRAINING_DATASET
    )
    return mart_checks.check_training_dataset(*marts.values())


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the counts and amounts of the daily, risk and fraud marts with the application view.

    Returns one row per mart and additive measure, with both totals and their difference.
    """

    def reconcile() -> DataFrame:
        marts = _load_aggregate_marts(open_tables(spark, tables_dir))
        return mart_checks.reconcile_marts(marts[APPLICATION_360], marts)

    return compute_and_materialize(spark, reconcile)


def mart_sanity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the keys, rates and band coverage of the daily, risk and fraud marts.

    Returns one row per mart and check, with the number of failing mart rows.
    """
    return compute_and_materialize(
        spark,
        lambda: mart_checks.check_mart_sanity(
            _load_aggregate_marts(open_tables(spark, tables_dir))
        ),
    )


def risk_band_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether the risk mart contains exactly the five bands A to E."""
    return mart_checks.check_band_coverage(
        _load_mart(spark, tables_dir, RISK_BAND_ANALYSIS)
    )


def unexpected_risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the missing or invalid band values in the risk mart, with their application counts and amounts."""
    return mart_checks.find_invalid_bands(
        _load_mart(spark, tables_dir, RISK_BAND_ANALYSIS)
    )


def daily_rate_recomputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each day's four published rates with those recomputed from its counts, and flag mismatches.

    Returns one row per day in the daily mart.
    """
    return mart_checks.recompute_daily_rates(_load_mart(spark, tables_dir, KPIS_DAILY))


def analytics_gate(
    spark: SparkSession, tables_dir: str, schema: str = "release_candidate"
) -> DataFrame:
    """Publish the marts to a release candidate schema and run the eleven release checks against their views.

    Returns one row per check, including failed checks, with the observed and expected values.
    """
    star = open_tables(spark, tables_dir)
    publishing.publish(
        Warehouse.in_scratch(spark).start_from(star, *STAR_TABLES), schema, layers=False
    )
    return mart_checks.evaluate_release_checks(
        mart_checks.collect_mart_metrics(
            star[FACT], publishing.published_marts(spark, schema)
        )
    )
