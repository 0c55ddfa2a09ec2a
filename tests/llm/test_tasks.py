"""Tests for executor-side array code: chunking, task retries and running without the package installed."""

import subprocess
import sys

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from loanloom.llm import arrays
from loanloom.llm.jaccard import find_duplicate_components
from loanloom.llm.shingles import shingle_sets
from tests.llm.helpers import collect_sorted_by_id, make_documents_df


def test_chunks_cover_each_text_once_without_splitting_it(monkeypatch):
    monkeypatch.setattr(arrays, "_SLICE_BYTES", 8)
    texts = pa.array(["skipped", "", "abcde", "fghij", "k" * 30, "", "l"])[1:]
    assert [texts[chunk].to_pylist() for chunk in arrays.iter_chunk_slices(texts)] == [
        ["", "abcde", "fghij"],
        ["k" * 30],
        ["", "l"],
    ]


def test_tokenization_respects_document_boundaries():
    words = arrays.split_unicode_words(pa.array(["Ab", "cd—É1", "", " ab"]))
    assert words.vocabulary.take(words.codes).to_pylist() == ["ab", "cd", "é1", "ab"]
    assert list(words.offsets) == [0, 1, 3, 3, 4]


def test_pickled_task_runs_without_importing_package(tmp_path):
    pickled_task = cloudpickle.dumps((shingle_sets, pa.array(["a b"]), 1))
    script = "import pickle, sys; f, *x = pickle.load(sys.stdin.buffer); f(*x); print('loanloom' in sys.modules)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
        ).strip()
        == b"False"
    )


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    long_text = " ".join(map(str, range(100)))
    docs = make_documents_df(
        spark, [long_text, "other", long_text + " more", "other"]
    ).select("doc_id", "text")
    components_df = find_duplicate_components(
        docs.mapInArrow(fail_first_attempt, docs.schema)
    )
    assert [row.component_id for row in collect_sorted_by_id(components_df)] == [
        0,
        1,
        0,
        1,
    ]
