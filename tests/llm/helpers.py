"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "!?",
    "😀 ǅ İ ß\u00a0é\u0301",
    "\x00a\x00",
    "word " * 30_000,
    "a" * 20_000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "spans",
    "block",
    "candidates",
    "hits",
    "label",
    "count",
    "size",
    "digest",
    "shard",
    "a.b",
)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions and extra columns to expose name collisions."""
    docs = spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    )
    return docs.coalesce(3).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_labels_df(spark: SparkSession, labels: Sequence[int | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(labels)), "doc_id long, label int"
    ).coalesce(1)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def zipf_words(rng: random.Random, count: int, vocab_size: int = 3000) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
