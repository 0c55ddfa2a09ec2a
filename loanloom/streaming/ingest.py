"""Streaming ingestion of CSV deliveries into the raw table, and of raw batches into the current applications table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.sql import to_aliased_columns, struct_of
from loanloom.operators.joins import lookup_join, with_size_stats, join_one_to_one
from loanloom.plans.incremental import VERSION_ORDER
from loanloom.plans.landing import FILE_VERDICTS, accepted_rows, judge_files
from loanloom.plans.staging import BatchTables, stage_new_batches
from loanloom.schema.fields import FIELD_NAMES, fields_between
from loanloom.schema.tables import COLUMNS, RAW
from loanloom.sources.csv_files import (
    DELIVERY_PART,
    delivered_files,
    is_hidden,
    read_deliveries,
)
from loanloom.sources.files import Files
from loanloom.sources.tables import StoredTable, Tables, literal_table
from loanloom.sources.updates import upsert_aggregates
from loanloom.sources.warehouse import Transaction, Warehouse
from loanloom.streaming.sink import start_stream, watch_inbox

CURRENT_APPLICATIONS = "current_applications"
INCREMENT_COUNTS = "increment_counts"
STREAMED_BATCHES = BatchTables(
    "streamed_versions", "streamed_rejections", "streamed_batches"
)


def start_csv_ingest(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Append well-formed CSV deliveries to the raw table, and record a validation result for every delivery.

    Deliveries must be moved into the inbox with an atomic rename. ID validation is deferred to staging.
    """

    def process_batch(transaction: Transaction, new_files_df: DataFrame) -> None:
        records_df = read_deliveries(
            warehouse.spark,
            inbox,
            _list_files_to_ingest(transaction, inbox, new_files_df),
        )
        validation_df = transaction.append(
            FILE_VERDICTS, judge_files(records_df, check_ids=False)
        )
        transaction.append(
            RAW, accepted_rows(records_df, validation_df, batch_id=str(uuid4()))
        )

    return start_stream(
        "csv_ingest",
        watch_inbox(warehouse.spark, inbox),
        warehouse,
        process_batch,
        every,
    )


def _list_files_to_ingest(
    transaction: Transaction, inbox: str, new_files_df: DataFrame
) -> list[str]:
    """List the files to validate. A multipart delivery is read in full by the micro-batch with its ``name`` part.

    Spark's file source skips empty and hidden files, so any that have not been validated yet are added here.
    """
    root = Files(transaction.spark, inbox).absolute(inbox)
    new_paths = {row.path for row in new_files_df.collect()}
    multipart_deliveries = {
        part_match[1]
        for part_match in map(DELIVERY_PART.match, new_paths)
        if part_match and part_match[2] == "name"
    }
    batch_files, skipped_files = [], []
    for name, size in delivered_files(transaction.spark, root).items():
        if part_match := DELIVERY_PART.match(f"{root}/{name}"):
            batch_files += [name] * (part_match[1] in multipart_deliveries)
        elif size == 0 or is_hidden(name):
            skipped_files.append(name)
        elif f"{root}/{name}" in new_paths:
            batch_files.append(name)
    if skipped_files and FILE_VERDICTS in transaction:
        skipped_df = literal_table(
            transaction.spark,
            {"source_file": "string"},
            [{"source_file": file} for file in skipped_files],
        )
        unvalidated_df = join_one_to_one(
            skipped_df,
            transaction[FILE_VERDICTS].select("source_file"),
            ["source_file"],
            "left_anti",
        )
        skipped_files = [row.source_file for row in unvalidated_df.collect()]
    return batch_files + skipped_files


def describe_landed_files(tables: Tables) -> DataFrame:
    """Return the acceptance status and raw-table control totals for each delivery that has data records."""
    agg_exprs = {
        "landed_rows": "count(*)",
        "null_fields": f"sum({' + '.join(f'int({name} IS NULL)' for name in FIELD_NAMES)})",
        "field_characters": f"sum(length(concat_ws('', {', '.join(FIELD_NAMES)})))",
    }
    return (
        tables[FILE_VERDICTS]
        .filter("data_records > 0")
        .join(
            tables[RAW].groupBy("source_file").agg(*to_aliased_columns(agg_exprs)),
            "source_file",
            "left",
        )
        .selectExpr(
            "source_file",
            "verdict = 'accepted' AS accepted",
            *(f"coalesce({name}, 0) AS {name}" for name in agg_exprs),
        )
    )


def start_application_ingest(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Validate complete raw batches as they arrive, and upsert the latest valid version of each application.

    A batch must be a single file, or be contained in a single directory that is renamed into the inbox.
    """

    def process_batch(transaction: Transaction, new_files_df: DataFrame) -> None:
        raw_df = _read_complete_batches(warehouse.spark, inbox, new_files_df)
        valid_df, counts = stage_new_batches(transaction, raw_df, STREAMED_BATCHES)
        _upsert_current(transaction, valid_df)
        metrics = {
            "increment": transaction.epochs[CURRENT_APPLICATIONS]["epoch"],
            **counts,
        }
        transaction.append(
            INCREMENT_COUNTS,
            literal_table(
                transaction.spark, dict.fromkeys(metrics, "bigint"), [metrics]
            ),
        )

    return start_stream(
        CURRENT_APPLICATIONS,
        watch_inbox(warehouse.spark, inbox),
        warehouse,
        process_batch,
        every,
    )


def _read_complete_batches(
    spark: SparkSession, inbox: str, new_files_df: DataFrame
) -> DataFrame:
    """Read each raw batch in the new files in full, including rows in its directory beyond this micro-batch."""
    root = Files(spark, inbox).absolute(inbox)
    new_paths = [row.path for row in new_files_df.collect()]
    scan_paths = {
        path if (parent_dir := path.rpartition("/")[0]) == root else parent_dir
        for path in new_paths
    }
    batch_ids_df = with_size_stats(
        StoredTable(COLUMNS[RAW], new_paths).read(spark).select("batch_id").distinct()
    )
    raw_df = StoredTable(COLUMNS[RAW], sorted(scan_paths)).read(spark)
    return lookup_join(
        raw_df, batch_ids_df, ["batch_id"], "left_semi", nulls_match=True
    )


def _upsert_current(transaction: Transaction, valid_df: DataFrame) -> None:
    value_cols = (
        *fields_between("customer_id", "fraud_confirmed"),
        "batch_id",
        "raw_ingested_at",
    )
    agg_exprs = {
        "winner": f"max_by({struct_of(value_cols)}, {struct_of(VERSION_ORDER)})",
        "versions": "sum(versions)",
    }

    def merge_versions(versions_df: DataFrame) -> DataFrame:
        return (
            versions_df.groupBy("application_id")
            .agg(*to_aliased_columns(agg_exprs))
            .select("application_id", "winner.*", "versions")
        )

    updates_df = valid_df.selectExpr("application_id", *value_cols, "1L AS versions")
    upsert_aggregates(
        transaction, CURRENT_APPLICATIONS, updates_df, "application_id", merge_versions
    )
