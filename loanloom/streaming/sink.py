"""Read an inbox directory as a stream and commit each micro-batch to a warehouse exactly once."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from loanloom.errors import GateError
from loanloom.schema.tables import COLUMNS, to_ddl
from loanloom.sources.files import Files
from loanloom.sources.updates import upsert_rows
from loanloom.sources.warehouse import Transaction, Warehouse

# Approximate micro-batch size when processing a backlog. Files are never split across micro-batches.
MAX_BYTES_SETTING = "spark.loanloom.stream.maxBytesPerTrigger"
DEFAULT_MAX_BYTES = 16 * 2**30


def inbox_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with recursive file lookup and a byte limit per trigger."""
    max_bytes = spark.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )


def read_inbox(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Stream the Parquet files under ``inbox`` using the declared schema of ``table_name``."""
    return inbox_reader(spark).schema(to_ddl(COLUMNS[table_name])).parquet(inbox)


def watch_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream only the ``path`` of each new file, for jobs that must read related files together."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    return (
        inbox_reader(spark)
        .format("binaryFile")
        .schema(binary_file_schema)
        .load(inbox)
        .select("path")
    )


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, in a transaction that also records the batch's epoch ID.

    Batches replayed after a restart are detected by epoch ID and skipped, which makes writes idempotent. Epoch IDs
    are only valid within one checkpoint, so the stream fails if its checkpoint was lost or reset.
    With a trigger interval such as ``every="1 minute"`` the query keeps running; without one it processes the
    available data and stops. Progress is saved in the warehouse under ``name``.
    """
    checkpoint_dir = f"{warehouse.root}/streams/{name}"

    def commit_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = json.loads(
            Files(warehouse.spark, checkpoint_dir).read_text(
                f"{checkpoint_dir}/metadata"
            )
        )["id"]
        last_commit = warehouse.snapshot().epochs.get(
            name, {"query_id": query_id, "epoch": -1}
        )
        if last_commit["query_id"] != query_id:
            raise GateError(
                f"{checkpoint_dir} is not the checkpoint that the tables of {name} were written with"
            )
        if epoch_id <= last_commit["epoch"]:
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.transaction() as transaction:
            transaction.epochs[name] = {"query_id": query_id, "epoch": epoch_id}
            process_batch(transaction, batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def start_upsert_stream(
    table_name: str,
    agg_df: DataFrame,
    key_cols: Sequence[str],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the groups that each micro-batch updates."""

    def upsert_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        upsert_rows(transaction, table_name, updates_df, key_cols)

    return start_stream(table_name, agg_df, warehouse, upsert_batch, every, "update")
