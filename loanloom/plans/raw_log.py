"""Append-only log of raw records, with hash-based change detection between deliveries of an application."""

from pyspark.sql import DataFrame

from loanloom.functions.hashing import content_hash
from loanloom.functions.parsing import clean_text
from loanloom.functions.sql import first_matching_label
from loanloom.operators.joins import lookup_join, with_size_stats
from loanloom.operators.sizes import repartition_small_input
from loanloom.operators.versions import get_previous_timestamps
from loanloom.plans.staging import describe_batches, unseen_batches
from loanloom.schema.fields import FIELD_NAMES
from loanloom.sources.scratch import materialize
from loanloom.sources.warehouse import Transaction

RAW_LOG = "raw_log"
LOGGED_BATCHES = "raw_log_batches"


def append_batches(transaction: Transaction, raw_df: DataFrame) -> None:
    """Append batches that are not yet in the log, adding a hash of each row's 42 raw fields."""
    if LOGGED_BATCHES in transaction:
        raw_df = unseen_batches(raw_df, transaction[LOGGED_BATCHES])
    hashed_df = repartition_small_input(raw_df).selectExpr(
        "*", f"{content_hash(FIELD_NAMES)} AS record_hash"
    )
    appended_df = transaction.append(RAW_LOG, hashed_df)
    transaction.append(LOGGED_BATCHES, describe_batches(appended_df))


def classify_deliveries(log_df: DataFrame) -> DataFrame:
    """Assign each logged row a ``change_type`` by comparing it with its application's previous delivery.

    A delivery is the set of rows with the same trimmed ID and ingestion timestamp. Only redeliveries,
    which are rare, are joined back to the log.
    """
    records_df = log_df.selectExpr(
        f"{clean_text('application_id')} AS application_id",
        "batch_id",
        "ingested_at",
        "record_hash",
    )
    records_with_id_df = records_df.filter("application_id IS NOT NULL")
    redeliveries_df = materialize(
        get_previous_timestamps(records_with_id_df, "application_id", "ingested_at")
    )

    previous_hashes_df = records_with_id_df.selectExpr(
        "application_id", "ingested_at AS previous_time", "record_hash"
    )
    unchanged_lookup_df = (
        lookup_join(
            previous_hashes_df,
            redeliveries_df,
            ["application_id", "previous_time"],
            "inner",
            nulls_match=True,
        )
        .selectExpr(
            "application_id", "ingested_at", "record_hash", "true AS is_unchanged"
        )
        .distinct()
    )
    delivery_keys = ["application_id", "ingested_at"]
    flagged_df = lookup_join(
        records_df,
        redeliveries_df.selectExpr(*delivery_keys, "true AS is_repeat"),
        delivery_keys,
        nulls_match=True,
    )
    flagged_df = lookup_join(
        flagged_df,
        with_size_stats(unchanged_lookup_df),
        [*delivery_keys, "record_hash"],
        nulls_match=True,
        source=records_df,
    )
    change_types = {
        "no_id": "application_id IS NULL",
        "unchanged": "is_unchanged",
        "changed": "is_repeat",
    }
    return flagged_df.selectExpr(
        *records_df.columns,
        f"{first_matching_label(change_types, 'new')} AS change_type",
    )
