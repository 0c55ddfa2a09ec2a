import random
import re
from collections import Counter
from itertools import chain, combinations

import duckdb
import pytest

from loanloom.crosscheck import load_duckdb_sql
from loanloom.llm import jaccard, jobs
from loanloom.llm.components import connected_components
from loanloom.llm.jaccard import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    find_duplicate_components,
    find_similar_pairs,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    zipf_words,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold_pct: int
) -> set[tuple[int, int]]:
    pairs = combinations([n for n, shingle_set in enumerate(sets) if shingle_set], 2)
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def reference_component_labels(node_count: int, edges) -> list[int]:
    labels = list(range(node_count))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(seed: int, vocab_size: int) -> list[str]:
    """Generate texts by repeated copying and mutation, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [zipf_words(rng, rng.randint(2, 70), vocab_size) for _ in range(25)]
    for _ in range(350):
        words = list(rng.choice(texts))
        start = rng.randint(0, len(words))
        words[start : start + rng.randint(0, 2)] = zipf_words(
            rng, rng.randint(0, 3), vocab_size
        )
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice([" ", "\n ", "\t"]).join(words) for words in texts]


@pytest.mark.parametrize("percent, width, vocabulary", [(75, 5, 3000), (60, 1, 40)])
def test_similar_pairs_and_components_match_brute_force(
    spark, monkeypatch, percent, width, vocabulary
):
    monkeypatch.setattr(jaccard, "_TILE_GROUPS", 8)
    monkeypatch.setattr(jaccard, "_GROUP_MEMBERS", 2)
    monkeypatch.setattr(jaccard, "_HOT_SHINGLES", 500)
    texts = [
        *generate_near_duplicates(percent, vocabulary),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
    ]
    docs = make_documents_df(spark, texts)
    config = SimilarityConfig(percent / 100, width)
    shingle_sets = [shingles(text, width) for text in texts]
    edges = brute_force_similar_pairs(shingle_sets, percent)

    expected = list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            reference_component_labels(len(texts), edges),
        )
    )
    assert (
        list(map(tuple, collect_sorted_by_id(find_duplicate_components(docs, config))))
        == expected
    )

    pairs_df, members_df = find_similar_pairs(docs, config)
    set_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    assert [row.set_id for row in collect_sorted_by_id(members_df)] == set_ids
    assert sorted(row[:2] for row in pairs_df.collect()) == sorted(
        pair for pair in edges if set(pair) <= set(set_ids)
    )
    assert Counter(dict(count_links(pairs_df, members_df).collect())) == Counter(
        chain.from_iterable(edges)
    )


def test_merges_large_cluster_without_enumerating_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_verify = jaccard._verified
    words = zipf_words(rng, 120)
    texts = [
        " ".join([*words[: n % 120], f"own{n}", *words[n % 120 + 1 :]])
        for n in range(2000)
    ]
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    assert {
        row.component_id
        for row in find_duplicate_components(
            make_documents_df(spark, texts + texts[:1] * 1000)
        ).collect()
    } == {0}
    assert sum(candidate_counts) < 10 * len(texts)


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    long_text = " ".join(map(str, range(200)))
    texts = [
        long_text,
        long_text,
        long_text + " more",
        "z " + long_text[::-1],
        "b",
        None,
        None,
        "c",
    ]
    docs = make_documents_df(spark, texts, [3, 3, 9, 4, 4, 5, 6, None])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [row[:2] for row in collect_sorted_by_id(deduped_df)] == [
        (3, long_text),
        (4, "b"),
        (5, None),
        (6, None),
    ]


def test_handles_empty_input(spark):
    assert find_duplicate_components(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_long_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[150], neighbour) for neighbour in nodes[150:]),
    ]
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert [
        labels.get(node, node) for node in range(300)
    ] == reference_component_labels(300, edges)


def test_job_matches_duckdb_reference(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = sorted(
        connection.sql(load_duckdb_sql("near_duplicate_groups")).fetchall()
    )
    assert (
        list(
            map(
                tuple,
                collect_sorted_by_id(jobs.near_duplicate_groups(spark, corpus_dir)),
            )
        )
        == expected
    )


def test_splits_only_oversized_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_GROUP_MEMBERS", 100)
    sets_df = spark.range(1100).selectExpr(
        "id AS set_id", "binary(string(id < 100)) AS `group`"
    )
    rows = jaccard._split_large_groups(sets_df).collect()
    small, large = (
        Counter(row.group for row in rows if (row.set_id < 100) == is_small)
        for is_small in (True, False)
    )
    assert list(small.values()) == [100] and not small.keys() & large.keys()
    assert len(large) == 10 and large.total() == 1000 and max(large.values()) < 150


def test_large_table_plans_salt_hot_keys_without_changing_components(
    spark, as_if_large, written_plans
):
    texts = generate_near_duplicates(1, 3000)
    texts += [max(texts, key=len)] * 200
    expected = reference_component_labels(
        len(texts), brute_force_similar_pairs([shingles(text, 5) for text in texts], 75)
    )
    assert [
        row.component_id
        for row in collect_sorted_by_id(
            find_duplicate_components(make_documents_df(spark, texts))
        )
    ] == expected
    salted_keys = set(
        re.findall(r"hashpartitioning\((\w+)#\w+, _salt", "".join(written_plans))
    )
    assert salted_keys >= {"digest", "set_id", "b", "low"}
