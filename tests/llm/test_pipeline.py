"""Tests for the corpus pipeline. The injected insults and credentials are synthetic."""

import random

import pytest

import corpus_pipeline
from loanloom.llm.jobs import encode_with_digests
from tests.llm.helpers import (
    collect_sorted_by_id,
    make_documents_df,
    make_labels_df,
    zipf_words,
)


@pytest.fixture
def planted(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join(zipf_words(rng, 120)) for _ in range(100)]
    benchmark_text = " ".join(zipf_words(rng, 14))
    texts[:20] = [text + " idiot" for text in texts[:20]]
    texts[90:94] = [
        texts[30],
        texts[31] + " more",
        texts[0].removesuffix(" idiot"),
        f"see {benchmark_text}",
    ]
    texts[94:97] = [None, "", "ab " * 40_000]
    texts[97] += " password=madeup123 end"
    docs = make_documents_df(
        spark, [*texts, texts[50], "no id"], [*range(100), 50, None]
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = make_labels_df(spark, [1] * 15 + [None] * 5 + [0] * 60).toDF(
        "doc_id", "toxic"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return spark.read.parquet(str(tmp_path / "documents.parquet"))


def test_each_stage_affects_only_its_target_rows(spark, planted, tmp_path):
    docs, retained_ids = planted, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == planted.dtypes
        retained_ids[name] = [row.doc_id for row in collect_sorted_by_id(docs)]

    assert retained_ids["toxicity"] == [*range(20, 51), *range(50, 100), None]
    # Document 92 is retained because the toxicity stage already dropped its near-duplicate.
    assert retained_ids["near_duplicates"] == [*range(20, 90), *range(92, 100)]
    assert (
        retained_ids["decontamination"]
        == retained_ids["secrets"]
        == [*range(20, 90), 92, *range(94, 100)]
    )
    (redacted,) = set(docs.collect()) - set(planted.collect())
    assert (
        redacted.doc_id == 97
        and redacted.text.endswith(" [REDACTED] end")
        and redacted.n_chars == len(redacted.text)
    )
    assert collect_sorted_by_id(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_by_id(encode_with_digests(docs))


def test_each_stage_handles_empty_input(spark, planted, tmp_path):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, planted.limit(0), str(tmp_path)).count() == 0
