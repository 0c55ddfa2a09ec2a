"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Null text is treated as empty, and empty input produces empty output.
From the second stage onward, ``doc_id`` is unique and non-null.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm.corpus import read_table
from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.jaccard import drop_near_duplicates
from loanloom.llm.jobs import encode_with_digests, build_toxicity_model
from loanloom.llm.secret_scan import redact_secrets
from loanloom.llm.toxicity import drop_toxic
from loanloom.sources.scratch import materialize, compute_and_materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop documents classified as toxic."""
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for redacted documents. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, token count, and digests of the ids and the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet, and only the last is retained."""

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return compute_and_materialize(spark, apply_stages)
