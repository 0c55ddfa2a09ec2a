import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.llm import jobs
from loanloom.llm.search import (
    _ShardSearcher,
    _QueryBlock,
    _Scoring,
    _weighted_terms,
    build_index,
    search,
)
from tests.llm.helpers import EDGE_CASE_TEXTS, make_documents_df, zipf_words


def reference_scores(
    texts: list[str | None], queries: list[str | None]
) -> list[dict[int, float]]:
    term_counts = [
        Counter(re.findall(r"[^\W_]+", (text or "").lower()))
        for text in [*texts, *queries]
    ]
    documents = term_counts[: len(texts)]
    doc_freq = Counter(term for terms in documents for term in terms)
    mean_length = sum(terms.total() for terms in documents) / len(texts)

    def score_bm25(query: Counter, terms: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * terms.total() / mean_length)
        return sum(
            math.log1p((len(texts) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            * 2.2
            * terms[t]
            / (terms[t] + length_norm)
            for t in sorted(query.keys() & terms.keys())
        )

    return [
        {n: s for n, terms in enumerate(documents) if (s := score_bm25(query, terms))}
        for query in term_counts[len(texts) :]
    ]


def assert_top_k_matches(
    actual: list, expected: dict[int, dict[int, float]], k: int
) -> None:
    for query_id, scores in expected.items():
        top_k_ids = sorted(
            scores, key=lambda doc_id: (-round(scores[doc_id], 9), doc_id)
        )[:k]
        rows = sorted(
            (row for row in actual if row.query_id == query_id),
            key=lambda row: row["rank"],
        )
        assert [(row["rank"], row.doc_id) for row in rows] == list(
            enumerate(top_k_ids, 1)
        )
        assert [row.score for row in rows] == pytest.approx(
            [scores[doc_id] for doc_id in top_k_ids], rel=1e-5
        )


def make_queries_df(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize("k, block_terms", [(1, 10**6), (7, 150)])
def test_results_match_brute_force_across_shards_and_query_blocks(
    spark, configure, k, block_terms
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 90)
    rng = random.Random(k)
    texts = [" ".join(zipf_words(rng, rng.randint(1, 150))) for _ in range(600)]
    texts += [texts[0]] * 300 + [
        text for text in EDGE_CASE_TEXTS if not text or text.isascii()
    ]
    queries = [*texts[:12], "w1", "W2, w2 unknown", "unknown", "", None, "word"]
    index = build_index(make_documents_df(spark, texts), shard_bytes=1)
    assert index.n_shards > 9 and index.n_documents == len(texts)
    results = search(
        index, make_queries_df(spark, queries), k, block_terms=block_terms
    ).collect()
    assert_top_k_matches(results, dict(enumerate(reference_scores(texts, queries))), k)


def test_each_shard_has_one_row_group_and_appears_once_per_shuffle(
    spark, configure, written_plans
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    texts = [f"w{n} w{n % 7} common" for n in range(60)]
    index = build_index(make_documents_df(spark, texts), shard_bytes=1)
    assert (
        sum(pq.read_metadata(file).num_row_groups for file in index.shards.inputFiles())
        == index.n_shards
        > 9
    )
    assert sorted(row.shard for row in index.shards.select("shard").collect()) == list(
        range(index.n_shards)
    )

    results = search(
        index, make_queries_df(spark, texts[:12]), k=2, block_terms=20
    ).collect()
    assert_top_k_matches(
        results, dict(enumerate(reference_scores(texts, texts[:12]))), 2
    )
    search_plans = [
        plan for plan in written_plans if "posted_counts" in plan and "query_id" in plan
    ]
    assert [plan.count("Generate explode") for plan in search_plans] == [1, 1, 1]


def test_prunes_most_documents_before_full_scoring(spark):
    rng = random.Random(0)
    texts = [" ".join(zipf_words(rng, rng.randint(20, 200))) for _ in range(3000)]
    index = build_index(make_documents_df(spark, texts).coalesce(1))
    queries = _QueryBlock(
        _weighted_terms(index, make_queries_df(spark, texts[:20])).toArrow(), 5
    )
    shard_row = pa.concat_batches(
        index.shards.toArrow().to_batches()
    ).to_struct_array()[0]
    searcher = _ShardSearcher(
        shard_row, queries, _Scoring(1.2, 0.75, index.n_words / index.n_documents)
    )
    assert np.mean([searcher.run(query) for query in range(20)]) < len(texts) / 5


def test_handles_empty_tables_null_ids_and_duplicate_rows(spark):
    index = build_index(
        make_documents_df(spark, ["a b", "a b", "a", None], [5, 5, None, 6])
    )
    assert [
        (row["rank"], row.doc_id)
        for row in search(index, make_queries_df(spark, ["a"])).collect()
    ] == [(1, 5), (2, 5)]
    assert search(index, make_queries_df(spark, [])).count() == 0
    assert (
        search(
            build_index(make_documents_df(spark, [])), make_queries_df(spark, ["a"])
        ).count()
        == 0
    )


def test_job_uses_every_fiftieth_document_as_query(spark, corpus_dir, corpus):
    texts = [doc["text"] for doc in corpus]
    expected = dict(zip(range(0, len(texts), 50), reference_scores(texts, texts[::50])))
    assert_top_k_matches(
        jobs.similar_documents(spark, corpus_dir).collect(), expected, 10
    )
