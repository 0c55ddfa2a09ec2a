"""Intermediate tables, stored in the shared ``spark.checkpoint.dir`` directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import LoanloomError
from loanloom.sources.files import Files

_tables_folder: ContextVar[str | None] = ContextVar("tables_folder", default=None)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SINGLE_ROW_GROUPS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}
_SMALL_ROW_GROUPS = {"parquet.block.size": str(1024 * 1024)}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise LoanloomError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/loanloom-{label}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it recursively on exit."""
    temp_dir = scratch_path(spark, label)
    try:
        yield temp_dir
    finally:
        Files(spark, temp_dir).remove_folder(temp_dir)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote within this context."""
    with temporary_folder(spark, "tables") as tables_dir:
        token = _tables_folder.set(tables_dir)
        try:
            yield
        finally:
            _tables_folder.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of the context. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def materialize(
    rows: DataFrame, *partition_by: str, large_rows: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, for results that are reused or must stay stable.

    Spark reads and writes Parquet in batches of thousands of rows, regardless of row size. For megabyte-sized rows,
    set ``large_rows`` to write one row per row group, so that a task holds only one row in memory at a time.
    """
    return _write_and_read_back(
        rows,
        _table_path(rows.sparkSession),
        *partition_by,
        **(_SINGLE_ROW_GROUPS if large_rows else {}),
    )


def materialize_splittable(rows: DataFrame) -> DataFrame:
    """Materialize skewed data with small row groups, so that downstream scans are balanced without a shuffle.

    Scans split files by size, but only at row group boundaries, and by default a file under 128 MB has one row group.
    """
    return _write_and_read_back(
        rows, _table_path(rows.sparkSession), **_SMALL_ROW_GROUPS
    )


def compute_and_materialize(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step computation, materialize its result and delete its intermediate tables.

    Each step's shuffle files are cleaned up once its table is written, so only one step's are on disk at a time.
    """
    path = _table_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        with temporary_tables(spark):
            return _write_and_read_back(compute(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _table_path(spark: SparkSession) -> str:
    tables_dir = _tables_folder.get()
    return f"{tables_dir}/{uuid4().hex}" if tables_dir else scratch_path(spark, "table")


def _write_and_read_back(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    rows.write.options(**options).partitionBy(list(partition_by)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
