"""Job entry points that run the loads against a directory of input tables.

Jobs never modify the input directory. Each one runs in a new warehouse in the shared scratch space and
returns the data it wrote there.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import GateError
from loanloom.marts import publishing
from loanloom.marts.definitions import (
    APPLICATION_360,
    KPIS_DAILY,
    build_application_view,
    join_dimensions,
)
from loanloom.plans import (
    audit,
    bootstrap,
    history,
    incremental,
    landing,
    merges,
    outcomes,
    raw_log,
    refresh,
    staging,
    star,
)
from loanloom.quality.batch_checks import run_batch_gate
from loanloom.schema.fields import FIELD_NAMES, OUTCOMES
from loanloom.schema.star import (
    CALENDAR,
    CHANNEL,
    CREDIT_PROFILE,
    CUSTOMER,
    DIGITAL_RISK,
    DIMENSION_KEYS,
    FACT,
    FACT_VALUES,
    LOCATION,
    STAR_TABLES,
    Dimension,
)
from loanloom.schema.tables import (
    AUDIT,
    CSV_ARCHIVE,
    OUTCOME_EVENTS,
    QUARANTINE,
    RAW,
    STAGING,
)
from loanloom.session import concurrently
from loanloom.sources.csv_files import (
    archived_records,
    parse_records,
    restore_deliveries,
)
from loanloom.sources.scratch import scratch_path, temporary_folder
from loanloom.sources.updates import with_last_append_metadata
from loanloom.sources.warehouse import Transaction, Warehouse, open_tables

_log = logging.getLogger(__name__)

# A few columns from the fact table and each dimension, used to verify that a load assigned the correct keys.
_LOADED_VALUES = (
    "customer_id",
    "application_date",
    "uf",
    "channel",
    "bureau_inquiries_90d",
    "email_age_months",
    "requested_amount",
    "approved",
    "approved_amount",
    *OUTCOMES,
)


@contextmanager
def _temp_csv_folder(spark: SparkSession, tables_dir: str) -> Iterator[str]:
    """Restore the archived CSV files to a temporary directory and yield its path."""
    with temporary_folder(spark, "deliveries") as csv_dir:
        restore_deliveries(open_tables(spark, tables_dir)[CSV_ARCHIVE], csv_dir)
        yield csv_dir


def raw_file_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each archived source file for ingestion, and report the reason for any rejection.

    Returns one row per file. Checks apply in order: malformed file, empty file, missing or duplicate ID. IDs
    are compared untrimmed, and only within a file.
    """
    records_df = archived_records(open_tables(spark, tables_dir)[CSV_ARCHIVE])
    return landing.judge_files(parse_records(records_df))


def raw_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the source CSV files as unmodified strings, accepting or rejecting each file as a whole.

    Returns the rows of the accepted files from the written raw table. Storing strings means that ingestion
    never fails on a bad value, and that staging can always be rebuilt.
    """
    with _temp_csv_folder(spark, tables_dir) as csv_dir, Warehouse.in_scratch(
        spark
    ).transaction() as transaction:
        raw_df = landing.land_files(transaction, csv_dir)
    return raw_df.select(*FIELD_NAMES, "source_file")


def csv_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the source CSV files into staging and quarantine, and reconcile each file.

    Returns one row per file, including rejected files, with its raw, valid and rejected row counts and its
    staged amount. An ID that appears in two accepted files is rejected in both.
    """
    warehouse = Warehouse.in_scratch(spark)
    with _temp_csv_folder(spark, tables_dir) as csv_dir:
        bootstrap.stage_files(warehouse, csv_dir)
    return staging.account_for_files(
        *(warehouse[name] for name in (landing.FILE_VERDICTS, RAW, STAGING, QUARANTINE))
    )


def bootstrap_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a complete warehouse from the source CSV files, and report the size of each table and view.

    Returns one row for each of the ten tables and five views, with the run's audit status. Rejected files and
    quarantined rows don't fail the run; an empty raw table or a layer that doesn't reconcile does.
    """
    warehouse = Warehouse.in_scratch(spark)
    try:
        with _temp_csv_folder(spark, tables_dir) as csv_dir:
            bootstrap.bootstrap(
                spark, csv_dir, warehouse.root, f"rebuild_{uuid4().hex}"
            )
    except GateError as error:
        _log.warning("the rebuild is recorded as failed: %s", error)
    return bootstrap.describe_warehouse(warehouse)


def warehouse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a warehouse from the source CSV files, register every layer in the catalog, and query its row counts.

    Returns one row for each of the 16 catalog objects in raw, staging, trusted, analytics and governance. If
    those names are in use, the warehouse is published under a trial prefix instead.
    """
    warehouse = Warehouse.in_scratch(spark)
    schema = publishing.free_schema(spark)
    try:
        with _temp_csv_folder(spark, tables_dir) as csv_dir:
            bootstrap.rebuild(warehouse, csv_dir)
    except GateError as error:
        _log.warning("the rebuild is recorded as failed: %s", error)
    publishing.publish(warehouse, schema)
    return publishing.list_objects(spark, schema)


def bootstrap_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test recovery: stop a rebuild before the fact load, resume it, and return the published applications.

    The resumed run relies only on persisted state. The result matches an uninterrupted rebuild: one row
    per valid application, with its customer's latest income.
    """
    root = scratch_path(spark, "warehouse")
    schema = f"drill_{uuid4().hex}"
    try:
        with _temp_csv_folder(spark, tables_dir) as csv_dir:
            bootstrap.bootstrap(spark, csv_dir, root, schema, stop_after="dimensions")
            bootstrap.bootstrap(spark, csv_dir, root, schema, resume=True)
        applications_df = spark.table(f"{schema}.{APPLICATION_360.view}")
    except GateError as error:
        _log.warning("the rebuild is recorded as failed: %s", error)
        applications_df = build_application_view(Warehouse(spark, root))
    return applications_df.select(
        "application_id",
        "customer_id",
        "application_date",
        "uf",
        "channel",
        "risk_band",
        "approved",
        "approved_amount",
        "monthly_income",
    )


def _build_staging_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    with warehouse.transaction() as transaction:
        staging.refresh_staging(transaction, open_tables(spark, tables_dir)[RAW])
    return warehouse


def staging_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, cast and validate all raw rows, and load the valid ones into staging.

    Returns one row per application that passes all 49 rules and fits the target data types. All other raw
    rows are quarantined in the same commit.
    """
    return _build_staging_warehouse(spark, tables_dir)[STAGING].drop(
        "staging_record_id", "staging_loaded_at", "batch_id"
    )


def quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all raw rows, and quarantine the invalid ones with their rejection reasons and original payload.

    Returns one row per invalid raw row, including duplicates. Reasons are in rule order and the payload is
    JSON, so that the sender can be told exactly what to correct.
    """
    return _build_staging_warehouse(spark, tables_dir)[QUARANTINE].drop(
        "rejection_id", "rejected_at", "batch_id"
    )


def incremental_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage and reconcile each raw batch independently, allowing pending outcomes.

    Returns one row per batch with its raw, valid and rejected row counts, and the count of valid rows with a
    pending outcome. Duplicate IDs are checked only within a batch, since applications are resent when they change.
    """
    with Warehouse.in_scratch(spark).transaction() as transaction:
        staging.stage_new_batches(transaction, open_tables(spark, tables_dir)[RAW])
    return transaction[staging.LOADED_BATCHES.ledger].drop("id_checksum")


def raw_append_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the raw batches to the log with a content hash, and classify records as new, changed or unchanged.

    Returns one row per raw row. Each is compared only with its application's previous version, so reverting
    to older content counts as a change.
    """
    with Warehouse.in_scratch(spark).transaction() as transaction:
        raw_log.append_batches(transaction, open_tables(spark, tables_dir)[RAW])
    return raw_log.classify_deliveries(transaction[raw_log.RAW_LOG])


def batch_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open an audited run for every pipeline that has no active run.

    Returns one row per pipeline: whether a run was opened, the blocking run if not, and the resulting run
    counts. Concurrent runs of a pipeline would overwrite each other's output.
    """
    warehouse = Warehouse.in_scratch(spark).start_from(
        open_tables(spark, tables_dir), AUDIT
    )
    with warehouse.transaction() as transaction:
        requests_df = (
            transaction[AUDIT]
            .selectExpr("pipeline_name", "'bootstrap' AS load_type")
            .distinct()
        )
        opened_runs_df = audit.open_runs(transaction, requests_df)
    return audit.describe_openings(warehouse[AUDIT], opened_runs_df)


def batch_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close every pipeline's active run as completed or failed by reconciling its recorded row counts.

    Returns one row per closed run. A run is completed if raw equals valid plus rejected, and valid equals
    fact. Otherwise the error message names the first failed check.
    """
    warehouse = Warehouse.in_scratch(spark).start_from(
        open_tables(spark, tables_dir), AUDIT
    )
    with warehouse.transaction() as transaction:
        closed_runs_df = audit.close_runs(
            transaction, audit.active_runs(transaction[AUDIT])
        )
    return closed_runs_df.select(
        "batch_id",
        "pipeline_name",
        "status",
        "raw_rows",
        "valid_rows",
        "rejected_rows",
        "fact_rows",
        "error_message",
    )


def recent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each pipeline's five most recent runs, and flag the active one.

    Returns one row per run, ranked by recency. The active run is the most recent one that is still running.
    """
    return audit.recent_runs(open_tables(spark, tables_dir)[AUDIT])


def pipeline_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which pipelines fail often, are currently failing, or have unclosed runs.

    Returns one row per pipeline, with its failure rate, failures since its last completed run, and longest run.
    """
    return audit.summarize_pipelines(open_tables(spark, tables_dir)[AUDIT])


def _rebuild_dimension(
    warehouse: Warehouse, dimension: Dimension, tables_dir: str
) -> DataFrame:
    with warehouse.transaction() as transaction:
        star.refresh_dimension(
            transaction, dimension, open_tables(warehouse.spark, tables_dir)[STAGING]
        )
    return warehouse[dimension.table]


def dim_customer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the customer dimension with each customer's most recent attributes.

    Returns one row per customer ID, with surrogate keys from 1 in ID order. All attributes come from the
    customer's single latest application.
    """
    return _rebuild_dimension(Warehouse.in_scratch(spark), CUSTOMER, tables_dir)


def dim_location_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the location dimension with the region of each state.

    Returns one row per staged state code, with surrogate keys from 1 in code order. Unrecognized codes get
    an unknown region.
    """
    return _rebuild_dimension(Warehouse.in_scratch(spark), LOCATION, tables_dir)


def dim_channel_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the channel dimension with the group of each acquisition channel.

    Returns one row per staged channel, with surrogate keys from 1 in name order.
    """
    return _rebuild_dimension(Warehouse.in_scratch(spark), CHANNEL, tables_dir)


def dim_credit_profile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the dimension of distinct credit profiles, which is nearly as large as the fact table.

    Returns one row per combination of the nine fields, including nulls. Unlike the customer dimension, it
    preserves the point-in-time values of each application.
    """
    return _rebuild_dimension(Warehouse.in_scratch(spark), CREDIT_PROFILE, tables_dir)


def dim_digital_risk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the dimension of distinct digital and anti-fraud signals.

    Returns one row per combination of the six signals, including nulls.
    """
    return _rebuild_dimension(Warehouse.in_scratch(spark), DIGITAL_RISK, tables_dir)


def calendar_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every date in the staged date range into the calendar dimension.

    Returns the full calendar. Dates in the range are overwritten, and all other existing dates are kept,
    because older fact rows may still reference them.
    """
    warehouse = Warehouse.in_scratch(spark).start_from(
        open_tables(spark, tables_dir), CALENDAR.table
    )
    return _rebuild_dimension(warehouse, CALENDAR, tables_dir)


def star_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the six dimensions and the fact table from staging.

    Returns one validated fact row per staged application. Nothing is committed unless all keys pass the
    uniqueness and referential integrity checks.
    """
    with Warehouse.in_scratch(spark).transaction() as transaction:
        star.refresh_star(transaction, open_tables(spark, tables_dir)[STAGING])
    return transaction[FACT]


def fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fact table without modifying the existing dimensions, and report unmatched lookups.

    Returns one row per staged application with its six dimension keys, each null if the dimension has no
    matching member. Only applications with all six keys are loaded into the fact table.
    """
    tables = open_tables(spark, tables_dir)
    with Warehouse.in_scratch(spark).transaction() as transaction:
        star.load_matching_fact(transaction, tables[STAGING], tables)
    return transaction[star.FACT_LOOKUPS].select(
        "application_id", *DIMENSION_KEYS, "loaded"
    )


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 customer history.

    Returns one row per version. Each is valid from its first application date until the next version starts,
    so attributes can be looked up as of any date.
    """
    history_df = history.build_customer_history(open_tables(spark, tables_dir)[STAGING])
    with Warehouse.in_scratch(spark).transaction() as transaction:
        return transaction.replace(history.CUSTOMER_HISTORY, history_df)


def merge_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the staged customers into the existing dimension, preserving its surrogate keys.

    Returns one row per customer in the source or target, with its merge action. Staged values, including
    nulls, overwrite existing ones.
    """
    tables = open_tables(spark, tables_dir)
    with Warehouse.in_scratch(spark).start_from(
        tables, CUSTOMER.table
    ).transaction() as transaction:
        next_key = merges.get_next_surrogate_keys(transaction)[CUSTOMER.key]
        merges.merge_dimension(transaction, CUSTOMER, tables[STAGING], next_key)
    return _with_merge_actions(transaction, CUSTOMER.table)


def _with_merge_actions(transaction: Transaction, table: str) -> DataFrame:
    return with_last_append_metadata(
        transaction, table, {"merge_action": "string"}
    ).fillna("unchanged", ["merge_action"])


def merge_snapshot_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert new credit profiles and digital signals into their dimensions, and resolve each application's keys.

    Returns one row per staged application with both keys and whether each is new. Existing rows never change.
    """
    tables = open_tables(spark, tables_dir)
    snapshot_dims = (CREDIT_PROFILE, DIGITAL_RISK)
    warehouse = Warehouse.in_scratch(spark).start_from(
        tables, *(dimension.table for dimension in snapshot_dims)
    )
    next_keys = merges.get_next_surrogate_keys(warehouse.snapshot())
    with warehouse.transaction() as transaction:
        staging_df = tables[STAGING]
        concurrently(
            spark,
            lambda dim: merges.merge_dimension(
                transaction, dim, staging_df, next_keys[dim.key]
            ),
            snapshot_dims,
        )
    return star.resolve_keys(tables[STAGING], warehouse, snapshot_dims).selectExpr(
        "application_id",
        "credit_profile_key",
        f"credit_profile_key >= {next_keys['credit_profile_key']} AS credit_profile_new",
        "digital_risk_key",
        f"digital_risk_key >= {next_keys['digital_risk_key']} AS digital_risk_new",
    )


def merge_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert staging into the existing star schema: insert new applications and update only changed ones.

    Returns each resulting fact row, joined to the merged dimensions, with its merge action. Existing rows
    keep their keys, and those with duplicate IDs are compared individually.
    """
    tables = open_tables(spark, tables_dir)
    warehouse = Warehouse.in_scratch(spark).start_from(tables, *STAR_TABLES)
    with warehouse.transaction() as transaction:
        merges.merge_star(transaction, tables[STAGING])
    merged_df = _with_merge_actions(transaction, FACT)
    return join_dimensions(
        merged_df, warehouse, (LOCATION, CHANNEL, CUSTOMER), how="left"
    ).selectExpr(
        "application_key",
        "IF(merge_action = 'insert', NULL, application_key) AS stored_key",
        "application_id",
        "customer_id",
        "uf",
        "channel",
        *FACT_VALUES,
        "merge_action",
    )


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw data into an empty star schema in two audited runs: the historical load, then all later batches.

    Each run skips batches that are already loaded. Returns the latest valid version of each application,
    regardless of how the batches were split between runs.
    """
    raw_df = open_tables(spark, tables_dir)[RAW]
    root = scratch_path(spark, "warehouse")
    incremental.load_batches(Warehouse(spark, root), raw_df.filter("batch_id IS NULL"))
    incremental.load_batches(Warehouse(spark, root), raw_df)
    return build_application_view(Warehouse(spark, root)).select(
        "application_id", *_LOADED_VALUES
    )


def incremental_gate(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Rebuild a warehouse from the historical load, add the other batches in two runs, and reconcile after each.

    Returns one row per batch with its raw, staging, quarantine and fact row counts, and whether they
    reconcile. With ``strict``, raises after the first run that leaves a batch unreconciled.
    """
    raw_df = open_tables(spark, tables_dir)[RAW]
    warehouse = Warehouse.in_scratch(spark)
    bootstrap.rebuild(warehouse, raw_df.filter("batch_id IS NULL"))
    checks_df = run_batch_gate(warehouse, strict)
    for bucket in (0, 1):
        incremental.load_batches(
            warehouse,
            raw_df.filter(
                f"batch_id IS NOT NULL AND pmod(hash(batch_id), 2) = {bucket}"
            ),
        )
        checks_df = run_batch_gate(warehouse, strict)
    return checks_df


def batch_backout(
    spark: SparkSession, tables_dir: str, batches: DataFrame | None = None
) -> DataFrame:
    """Load all raw batches, then roll back ``batches`` (by default, those of failed runs) without a rebuild.

    Returns one row per loaded application: whether it was kept, reverted to an earlier version or removed,
    and its current values in the star schema.
    """
    tables = open_tables(spark, tables_dir)
    warehouse = Warehouse.in_scratch(spark)
    incremental.load_batches(warehouse, tables[RAW])
    batches = tables[AUDIT].filter("status = 'failed'") if batches is None else batches
    actions_df = incremental.withdraw_batches(warehouse, batches)
    current_batches_df = warehouse[STAGING].select("application_id", "batch_id")
    remaining_df = build_application_view(warehouse).join(
        current_batches_df, "application_id"
    )
    return remaining_df.join(actions_df, "application_id", "full").selectExpr(
        "application_id",
        "nvl(backout_action, 'kept') AS backout_action",
        "withdrawn_batch_id",
        "batch_id",
        *_LOADED_VALUES,
    )


def warehouse_refresh_cycle(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the marts once, apply late-arriving outcomes, merge staging, and reconcile the views after each phase.

    Returns one row per phase, mart and measure, comparing the mart's total with that of the application view.
    With ``strict``, raises on a mismatch.
    """
    tables = open_tables(spark, tables_dir)
    schema = f"cycle_{uuid4().hex}"
    warehouse = Warehouse.in_scratch(spark).start_from(tables, *STAR_TABLES)
    phases = {
        "published": lambda: publishing.publish(warehouse, schema, layers=False),
        "outcomes": lambda: refresh.load_outcomes(warehouse, tables[OUTCOME_EVENTS]),
        "merged": lambda: refresh.load_staged(warehouse, tables[STAGING]),
    }
    for phase, action in phases.items():
        action()
        refresh.reconcile_views(warehouse, phase, schema, strict)
    return warehouse[refresh.VIEW_RECONCILIATION]


def late_outcome_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply default and fraud outcomes that arrived after the credit decision to the existing fact table.

    Returns each fact row with its resulting outcomes and whether they changed. The most recently reported
    event of each type takes precedence, regardless of arrival order.
    """
    tables = open_tables(spark, tables_dir)
    with Warehouse.in_scratch(spark).start_from(
        tables, FACT
    ).transaction() as transaction:
        outcomes.apply_outcomes(transaction, tables[OUTCOME_EVENTS])
    fact_df = with_last_append_metadata(transaction, FACT, {"changed": "boolean"})
    return fact_df.selectExpr(
        "application_key", "application_id", *OUTCOMES, "changed IS TRUE AS changed"
    )


def kpis_daily_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize the daily mart, apply late-arriving outcomes, and report the days whose KPIs changed.

    Returns one row per restated day, with its defaults, exposure and fraud cases before and after, for
    downstream consumers of the previous figures.
    """
    tables = open_tables(spark, tables_dir)
    warehouse = Warehouse.in_scratch(spark).start_from(tables, *STAR_TABLES)
    with warehouse.transaction() as transaction:
        transaction.replace(KPIS_DAILY.name, KPIS_DAILY.from_star(transaction))
    with warehouse.transaction() as transaction:
        return outcomes.restate_daily_kpis(
            transaction, outcomes.apply_outcomes(transaction, tables[OUTCOME_EVENTS])
        )
