"""Running aggregates of incoming applications. Each aggregation works on both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.measures import measure_expressions
from loanloom.functions.parsing import is_blank
from loanloom.functions.sql import (
    any_of,
    without_whole_stage_codegen,
    to_aliased_columns,
)
from loanloom.quality.rules import is_disallowed, cast_fields
from loanloom.schema.fields import FIELD_NAMES, FIELDS
from loanloom.schema.tables import RAW, STAGING
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.sink import read_inbox, start_upsert_stream

DAILY_QUALITY = "live_daily_quality"
DAILY_KPIS = "live_daily_kpis"
FRAUD_WINDOWS = "live_fraud_windows"


def aggregate_daily_quality(raw_df: DataFrame) -> DataFrame:
    """Count rows with blank, malformed or disallowed fields, and compute the maximum delay, per ingestion date."""
    blank_count_expr = " + ".join(f"int({is_blank(name)})" for name in FIELD_NAMES)
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in FIELD_NAMES)
    row_metrics_df = cast_fields(
        raw_df,
        "to_date(ingested_at) AS ingestion_date",
        f"{blank_count_expr} AS blanks",
    ).selectExpr(
        "ingestion_date",
        "blanks",
        f"{null_count_expr} AS nulls",
        f"{any_of(is_disallowed(field) for field in FIELDS)} AS has_disallowed",
        f"{without_whole_stage_codegen('datediff(ingestion_date, application_date)')} AS delay_days",
    )
    agg_exprs = {
        "raw_rows": "count(*)",
        "blank_rows": "count_if(blanks > 0)",
        "malformed_rows": "count_if(nulls > blanks)",
        "disallowed_rows": "count_if(has_disallowed)",
        "max_delay_days": "max(delay_days)",
    }
    return row_metrics_df.groupBy("ingestion_date").agg(*to_aliased_columns(agg_exprs))


def aggregate_daily_kpis(staged_df: DataFrame) -> DataFrame:
    """Aggregate volumes, rates and amounts by application date."""
    agg_exprs = measure_expressions(
        "total_applications",
        "approved_applications",
        "rejected_applications",
        "defaulted_approved_applications",
        "confirmed_fraud_cases",
        "approval_rate_pct",
        "default_rate_90d_pct",
        "fraud_rate_pct",
        "total_requested_amount",
        "total_approved_amount",
    )
    return staged_df.groupBy("application_date").agg(*to_aliased_columns(agg_exprs))


def aggregate_fraud_windows(staged_df: DataFrame) -> DataFrame:
    """Aggregate fraud and digital risk signals by state over seven-day windows that slide by one day."""
    sliding_window = window(
        col("application_date").cast("timestamp_ntz"), "7 days", "1 day"
    )
    agg_exprs = measure_expressions(
        "total_applications",
        "confirmed_fraud_cases",
        "fraud_rate_pct",
        "unverified_phone_cases",
        "inconsistent_document_cases",
        "max_ip_risk_score",
    )
    windowed_df = staged_df.groupBy(sliding_window, "uf").agg(
        *to_aliased_columns(agg_exprs)
    )
    return windowed_df.selectExpr(
        "to_date(window.start) AS window_start", "uf", *agg_exprs
    )


def start_quality_monitor(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts ``aggregate_daily_quality`` results from an inbox of raw rows."""
    agg_df = aggregate_daily_quality(read_inbox(warehouse.spark, inbox, RAW))
    return start_upsert_stream(
        DAILY_QUALITY, agg_df, ["ingestion_date"], warehouse, every
    )


def start_daily_kpis(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts ``aggregate_daily_kpis`` results from an inbox of staged applications."""
    agg_df = aggregate_daily_kpis(read_inbox(warehouse.spark, inbox, STAGING))
    return start_upsert_stream(
        DAILY_KPIS, agg_df, ["application_date"], warehouse, every
    )


def start_fraud_windows(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts ``aggregate_fraud_windows`` results from an inbox of staged applications."""
    agg_df = aggregate_fraud_windows(read_inbox(warehouse.spark, inbox, STAGING))
    return start_upsert_stream(
        FRAUD_WINDOWS, agg_df, ["window_start", "uf"], warehouse, every
    )
