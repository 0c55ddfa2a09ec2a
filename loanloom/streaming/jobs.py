"""Backfills of the streaming jobs from a directory of tables.

Each backfill replays the full history through its stream in several increments, restarting the query between
them, and returns the stream's output table from a scratch warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.models.baseline import train_baseline
from loanloom.schema.fields import OUTCOMES
from loanloom.schema.tables import CSV_ARCHIVE, OUTCOME_EVENTS, RAW, STAGING
from loanloom.sources.warehouse import Warehouse, open_tables
from loanloom.streaming import ingest, monitors, outcomes, scoring
from loanloom.streaming.replay import backfill


def _build_backfilled_warehouse(
    spark: SparkSession,
    tables_dir: str,
    start: Callable[..., StreamingQuery],
    *tables: str
) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    backfill(start, warehouse, open_tables(spark, tables_dir), *tables)
    return warehouse


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest CSV files exactly once as they arrive in a directory, rejecting malformed files.

    Returns one row per file that has records, with control totals for the ingested data.
    """
    return ingest.describe_landed_files(
        _build_backfilled_warehouse(
            spark, tables_dir, ingest.start_csv_ingest, CSV_ARCHIVE
        )
    )


def stream_warehouse_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain a table of current applications from a stream of raw batches, with validation and quarantine.

    Returns one row per application with its latest valid version and its count of valid versions.
    """
    warehouse = _build_backfilled_warehouse(
        spark, tables_dir, ingest.start_application_ingest, RAW
    )
    return warehouse[ingest.CURRENT_APPLICATIONS].select(
        "application_id",
        "customer_id",
        "application_date",
        "monthly_income",
        "requested_amount",
        "approved",
        "approved_amount",
        *OUTCOMES,
        "batch_id",
        "raw_ingested_at",
        "versions",
    )


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor the daily completeness, validity and ingestion delay of incoming applications.

    Returns one row per ingestion date. Only field-level checks run, so rows are validated independently.
    """
    return _build_backfilled_warehouse(
        spark, tables_dir, monitors.start_quality_monitor, RAW
    )[monitors.DAILY_QUALITY]


def stream_kpis_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain daily credit KPIs from a stream of applications, including late-arriving ones.

    Returns one row per application date.
    """
    return _build_backfilled_warehouse(
        spark, tables_dir, monitors.start_daily_kpis, STAGING
    )[monitors.DAILY_KPIS]


def stream_fraud_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate fraud and digital risk signals by state over sliding seven-day windows.

    Returns one row per state and window start date. Every application is counted in seven windows.
    """
    return _build_backfilled_warehouse(
        spark, tables_dir, monitors.start_fraud_windows, STAGING
    )[monitors.FRAUD_WINDOWS]


def stream_latest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain each application's latest default and fraud outcomes, handling duplicates, reversals and late events.

    Returns one row per application that has a valid event. Redelivered events are deduplicated.
    """
    return outcomes.get_current_outcomes(
        _build_backfilled_warehouse(
            spark, tables_dir, outcomes.start_current_outcomes, OUTCOME_EVENTS
        )
    )


def stream_outcome_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join a stream of approved loans with a stream of outcome events to alert on early defaults and fraud.

    Returns one row per adverse event reported within 120 days of its application. Reversals don't retract alerts.
    """
    return _build_backfilled_warehouse(
        spark, tables_dir, outcomes.start_early_loss_alerts, STAGING, OUTCOME_EVENTS
    )[outcomes.ALERTS]


def stream_credit_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score a stream of applications for default risk with a saved model, writing each score exactly once.

    Returns one row per application with the baseline model's probability and the number of missing features.
    """
    tables = open_tables(spark, tables_dir)
    warehouse = Warehouse.in_scratch(spark)
    train_baseline(warehouse, tables)
    backfill(scoring.start_scoring, warehouse, tables, STAGING)
    return warehouse[scoring.LIVE_SCORES].drop("model_version")
