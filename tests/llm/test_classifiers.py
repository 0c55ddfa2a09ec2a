"""Tests for the quality and toxicity classifiers. All sentences, including the insults, are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.llm import jobs
from loanloom.llm.quality import (
    STATISTICS,
    FourierFeatures,
    _fit_ridge,
    document_statistics,
    isotonic_fit,
    score_quality,
    train_quality_model,
)
from loanloom.llm.toxicity import (
    IdentitySwapper,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_labels_df,
    zipf_words,
)


def test_document_statistics_match_hand_computed_values():
    empty_stats, stats = document_statistics(pa.array(["", "Ab Ab cdef.\n$1\n$1"]))
    assert not empty_stats.any()
    ratios = [
        4 / 5,
        3 / 5,
        4 / 25,
        2 / 5,
        np.log1p(5 / 3),
        2 / 3,
        1 / 3,
        *(np.array([2, 6, 2, 4, 1, 2]) / 17),
    ]
    assert list(stats) == pytest.approx([np.log(6), np.log1p(13 / 5), *ratios]) and len(
        stats
    ) == len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(np.zeros(4), np.full(4, 2.0), 20_000, seed=1).of(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_distributed_ridge_fit_matches_closed_form_solution(spark):
    statistics = np.random.default_rng(1).normal(size=(300, len(STATISTICS)))
    labels = (statistics[:, 0] * statistics[:, 1] > 0).astype(float)
    schema = "statistics array<double>, label double"
    training_df = spark.createDataFrame(
        list(zip(statistics.tolist(), labels.tolist())), schema
    )
    model = _fit_ridge(training_df.repartition(5), 64, 3.0, 0.1, 1)
    design = model.features.of(statistics)
    expected = np.linalg.solve(
        design.T @ design + 0.1 * np.eye(64), design.T @ (labels - labels.mean())
    )
    assert model.weights == pytest.approx(expected)


def test_isotonic_fit_pools_adjacent_violators():
    assert isotonic_fit([(0, 0, 1), (1, 1, 1), (4, 0, 2), (3, 1, 1)]) == [
        (0, 0),
        (5 / 3, 1 / 3),
        (3, 1),
    ]


@pytest.mark.parametrize(
    "train, score",
    [(train_quality_model, score_quality), (train_toxicity_model, score_toxicity)],
)
@pytest.mark.parametrize("labels", [[], [1, 1, 1], [0, 1, None, 1, 0, 1, 0, 0, 1]])
def test_scores_stay_in_range_for_edge_case_rows_and_labels(
    spark, train, score, labels
):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, "x", "x"], [*range(len(EDGE_CASE_TEXTS)), 3, None]
    )
    model = train(
        docs, make_labels_df(spark, labels).union(make_labels_df(spark, labels))
    )
    rows = collect_sorted_by_id(score(docs, model))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert rows[0].score == pytest.approx(rows[1].score) and rows[
        3
    ].score == pytest.approx(rows[-1].score)
    assert labels or {row.score for row in rows} == {
        0.5 if train is train_quality_model else 0.25
    }
    assert score(make_documents_df(spark, []), model).count() == 0


def test_identity_swapper_replaces_only_whole_words_within_same_class():
    pairs = IdentitySwapper([("deaf", "blind")]).pairs(
        "A deafening noise. My Deaf friend cooks!"
    )
    assert set(pairs) == {(" my deaf friend cooks", " my blind friend cooks")}


def test_counterfactuals_remove_identity_false_positives_and_preserve_recall(spark):
    rng, texts, labels = random.Random(0), [], []
    for n in range(900):
        is_toxic = n % 3 == 0
        group = rng.choice(
            ["gay", "muslim"] if is_toxic and n % 4 else ["ordinary", "thoughtful"]
        )
        # Some toxic examples contain no learnable insult, leaving the identity term as the only signal.
        noun = rng.choice(
            ["idiot", "vermin", "scum", f"unique{n}"[::-1]]
            if is_toxic
            else ["friend", "cook"]
        )
        texts.append(f"{' '.join(zipf_words(rng, 8))}. That {group} {noun} is here.")
        labels.append(int(is_toxic))
    docs = make_documents_df(spark, texts)
    eval_df = make_documents_df(
        spark,
        [
            "My gay friend is here.",
            "A Muslim cook.",
            "Gay scum.",
            "fine " * 30_000 + "idiots",
            None,
        ],
    )

    def get_retained_ids(weight: float) -> list[int]:
        model = train_toxicity_model(
            docs, make_labels_df(spark, labels), counterfactual_weight=weight
        )
        assert drop_toxic(eval_df, model).dtypes == eval_df.dtypes
        return [row.doc_id for row in collect_sorted_by_id(drop_toxic(eval_df, model))]

    assert get_retained_ids(0) == [4]
    assert get_retained_ids(5) == [0, 1, 4]


@pytest.mark.parametrize(
    "job, column, folds, fold",
    [(jobs.quality_scores, "quality", 3, 1), (jobs.toxicity_scores, "toxic", 5, 0)],
)
def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path, job, column, folds, fold
):
    labels = (
        pq.read_table(data_dir / "sf0.1" / "labels.parquet")
        .to_pandas()
        .set_index("doc_id")
    )
    rows = collect_sorted_by_id(job(spark, str(data_dir / "sf0.1")))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels.index]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if labels[column][row.doc_id] == label
                ]
            )
            > 0.9
        )

    labels.loc[[row.doc_id for row in held_out_rows], column] ^= 1
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.1" / "documents.parquet"
    )
    rerun_rows = collect_sorted_by_id(job(spark, str(tmp_path)))
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-4
    )
