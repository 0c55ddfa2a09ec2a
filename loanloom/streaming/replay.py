"""Backfill a streaming job by replaying historical data one increment at a time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from loanloom.operators.sizes import repartition_small_input
from loanloom.schema.tables import CSV_ARCHIVE, OUTCOME_EVENTS, RAW, STAGING
from loanloom.session import concurrently
from loanloom.sources.csv_files import restore_deliveries
from loanloom.sources.files import Files
from loanloom.sources.scratch import temporary_folder
from loanloom.sources.tables import Tables
from loanloom.sources.warehouse import Warehouse

INCREMENTS = 3

# Grouping column per table. Rows with the same value arrive together and are never split across increments.
_ARRIVAL_GROUP_COLUMNS = {
    CSV_ARCHIVE: "source_file",
    RAW: "batch_id",
    STAGING: "source_file",
    OUTCOME_EVENTS: "received_at",
}


def backfill(
    start_query: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    history: Tables,
    *table_names: str,
) -> None:
    """Replay all rows of the named tables through a stream, restarting the query for each increment.

    ``start_query`` is one of the package's ``start_`` functions, called with the warehouse and one inbox per table.
    """
    spark = warehouse.spark
    with temporary_folder(spark, "backfill") as root:
        fs = Files(spark, root)
        pending_dirs = {name: f"{root}/waiting/{name}" for name in table_names}
        inboxes = {name: f"{root}/inbox/{name}" for name in table_names}
        concurrently(
            spark,
            lambda name: _write_increments(name, history[name], pending_dirs[name]),
            table_names,
        )
        for increment in range(INCREMENTS):
            for name, inbox in inboxes.items():
                fs.make_folder(inbox)
                if fs.exists(
                    partition_dir := f"{pending_dirs[name]}/increment={increment}"
                ):
                    fs.rename(partition_dir, f"{inbox}/{increment}")
            start_query(warehouse, *inboxes.values()).awaitTermination()


def _write_increments(table_name: str, df: DataFrame, output_dir: str) -> None:
    """Hash-partition rows into ``increment=<n>`` directories, as CSV for the CSV archive and Parquet otherwise."""
    increments_df = df.withColumn(
        "increment", pmod(xxhash64(_ARRIVAL_GROUP_COLUMNS[table_name]), INCREMENTS)
    )
    if table_name == CSV_ARCHIVE:
        restore_deliveries(increments_df, output_dir, "increment")
        empty_file_writer = df.select("record_text").write.format("text")
    else:
        repartition_small_input(increments_df).write.partitionBy("increment").parquet(
            output_dir
        )
        empty_file_writer = df.write.format("parquet")
    # For an empty table, write an empty file so that the stream still runs once and creates its output tables.
    if not Files(df.sparkSession, output_dir).matching(f"{output_dir}/increment=*"):
        empty_file_writer.save(f"{output_dir}/increment=0")
