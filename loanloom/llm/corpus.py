"""Shared Spark helpers for the corpus operators: reading text, applying Arrow functions, and sampling."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from loanloom.llm.arrays import iter_chunk_slices
from loanloom.operators.sizes import estimate_scan_tasks, repartition_small_input
from loanloom.sources.scratch import materialize

# Higher label cardinality is treated as an input error, since model size grows with the number of labels.
MAX_LABELS = 1000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, repartitioning small inputs for expensive per-row processing."""
    return repartition_small_input(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def materialize_aggregate(df: DataFrame) -> DataFrame:
    """Materialize an aggregate, coalescing to at most one file per input split.

    The session's shuffle partition count is sized for the full corpus. Most intermediate results are far smaller,
    so opening and committing small files would otherwise dominate their run time.
    """
    return materialize(df.coalesce(estimate_scan_tasks(df)))


def bitmap_block() -> Column:
    """Return the bitmap block index for ``doc_id``. Document sets are stored as bitmaps of 64 consecutive ids."""
    return shiftright(coalesce("doc_id", lit(0)), 6)


def bitmap_bit() -> Column:
    """Return the bit mask for ``doc_id`` within its bitmap block. Null ids are treated as 0."""
    return expr("shiftleft(1L, int(coalesce(doc_id, 0) & 63))")


def filter_by_doc_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``.

    The ids are packed into bitmaps, which lets Spark broadcast many times more of them than it could as raw ids.
    The rows are shuffled only if the bitmaps are also too large to broadcast.
    """
    bitmaps = materialize_aggregate(
        ids.groupBy(bitmap_block().alias("block")).agg(
            bit_or(bitmap_bit()).alias("bitmap")
        )
    )
    join_condition = (bitmap_block() == bitmaps["block"]) & (
        bitmap_bit().bitwiseAND(bitmaps["bitmap"]) != 0
    )
    return df.where("doc_id IS NOT NULL").join(bitmaps, join_condition, "left_semi")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps an array of non-null strings to an array of the same length."""
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            func(texts[chunk_slice]).cast(arrow_type)
            for chunk_slice in iter_chunk_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns instead of record batches."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with a few megabytes of ``text`` each."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str | StructType
) -> DataFrame:
    """Map each batch of a few megabytes to any number of output rows. ``text`` must be non-null."""
    return map_batches(
        df, lambda batches: map(func, split_text_batches(batches)), schema
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` training ids and return each distinct ``text`` with its ``label`` and ``weight``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Sampling is deterministic by id
    and stratified, with roughly equal counts per label, so rare labels are included in full. ``weight`` is the number
    of labelled rows that a sampled row represents. A text sampled with multiple labels gets the maximum label.
    """
    labels = labels.select(col("doc_id").cast("long"), "label").dropna()
    label_counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")

    # Approximate the row's rank within its label under a pseudorandom ordering.
    approx_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * _lookup_by_label(label_counts)
    sampled = (
        labels.where(approx_rank <= 2 * max_documents)
        .orderBy(approx_rank, "doc_id", "label")
        .limit(max_documents)
    )
    weights = {
        label: label_counts[label] / count
        for label, count in sampled.groupBy("label").count().collect()
    }
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return (
        texts.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("weight", _lookup_by_label(weights))
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Each batch sent to Python has several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _lookup_by_label(values_by_label: dict) -> Column:
    entries = [
        lit(item)
        for label, value in values_by_label.items()
        for item in (label, float(value))
    ]
    return create_map(*entries)[col("label")] if values_by_label else lit(0.0)
