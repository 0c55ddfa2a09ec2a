import random
import re

import duckdb
import numpy as np
import pytest

from loanloom.crosscheck import load_duckdb_sql
from loanloom.llm import jobs
from loanloom.llm.decontamination import WuManber, drop_contaminated, find_contamination
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_physical_plan,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(
    text: str | None, items: list[tuple]
) -> tuple[int, list[int], list]:
    doc_words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_item_ids.add(item_id)
    return len(doc_words), sorted(matched_positions), sorted(matched_item_ids - {None})


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id string, text string").coalesce(1)


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_contamination_matches_brute_force_for_single_and_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(2)

    def generate_text(word_count: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(word_count)
        )

    items = [(f"item{n % 20}", generate_text(rng.randint(7, 16))) for n in range(24)]
    items += [
        items[0],
        ("twin", items[1][1]),
        (None, "X"),
        ("none", None),
        ("blank", "..."),
        ("run", "word " * 12),
    ]
    texts = [
        *(generate_text(rng.randint(0, 60)) for _ in range(200)),
        generate_text(3000),
        *EDGE_CASE_TEXTS,
    ]
    overlap_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        block_bytes=block_bytes,
    )
    assert [row[1:] for row in collect_sorted_by_id(overlap_df)] == [
        brute_force_overlap(text, items) for text in texts
    ]
    assert ("Exchange" in get_physical_plan(overlap_df)) == (block_bytes == 400)


def test_shift_table_prunes_most_positions():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 500, (300, 10))
    text = rng.integers(0, 500, 50_000)
    text[507:517] = patterns[7]
    searcher = WuManber(patterns)
    assert [list(indices) for indices in searcher.find(text)] == [[507], [7]]
    assert len(searcher.possible_ends(text)) < len(text) / 100


def test_preserves_clean_rows_with_null_or_duplicate_ids(spark):
    docs = make_documents_df(
        spark,
        ["The answer", "is 42", "is 42", "the ANSWER is: 42!", None],
        [1, 2, 2, 2, None],
    )
    benchmark_df = make_benchmark_df(spark, [("q", "the answer is 42")])
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (
        clean_df.dtypes == docs.dtypes
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert [row[:2] for row in collect_sorted_by_id(clean_df)] == [
        (1, "The answer"),
        (2, "is 42"),
        (2, "is 42"),
        (None, None),
    ]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 5
    assert find_contamination(make_documents_df(spark, []), benchmark_df).count() == 0


def test_job_matches_duckdb_reference(spark, corpus_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    expected = sorted(connection.sql(load_duckdb_sql("benchmark_overlap")).fetchall())
    assert any(row[-1] for row in expected)
    assert (
        list(
            map(tuple, collect_sorted_by_id(jobs.benchmark_overlap(spark, corpus_dir)))
        )
        == expected
    )
