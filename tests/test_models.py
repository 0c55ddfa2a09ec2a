"""Tests for the models against NumPy reference fits, including accuracy on held-out loans."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from loanloom.marts.definitions import build_point_in_time_dataset
from loanloom.models import baseline, decisions, segmentation
from loanloom.schema.fields import CREDIT_PROFILE_FIELDS
from loanloom.schema.star import FACT
from loanloom.schema.tables import COLUMNS, STAGING
from loanloom.sources.warehouse import open_tables
from tests.compare import connect_duckdb
from tests.samples import application, make_df, values

PROFILE = list(CREDIT_PROFILE_FIELDS)
MATURED = "approved AND NOT fraud_confirmed AND default_90d IS NOT NULL"


def auc(scores: pd.Series, labels: pd.Series) -> float:
    non_null = scores.notna() & labels.notna()
    ranks = scores[non_null].astype(float).rank()
    labels = labels[non_null].astype(bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def standardize(df: pd.DataFrame, reference: pd.DataFrame) -> np.ndarray:
    reference = reference[PROFILE].astype(float)
    return (
        ((df[PROFILE].astype(float) - reference.mean()) / reference.std(ddof=0))
        .fillna(0)
        .to_numpy()
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def newton_fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the baseline's L2-regularized logistic regression by Newton's method and return [intercept, *weights]."""
    design = np.c_[np.ones(len(features)), features]
    ridge = np.diag([0] + [0.001] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(20):
        p = sigmoid(design @ weights)
        hessian = (design.T * p * (1 - p)) @ design / len(p) + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (p - labels) / len(p) + ridge @ weights
        )
    return weights


def test_baseline_and_reports_match_reference_fit(spark, warehouse, awkward_dir):
    conn = connect_duckdb(awkward_dir)
    tables = open_tables(spark, awkward_dir)
    loans = conn.sql(
        f"FROM fact_applications NATURAL JOIN dim_credit_profile WHERE {MATURED}"
    ).df()
    expected_weights = newton_fit(
        standardize(loans, loans), loans.default_90d.to_numpy(float)
    )
    model = baseline.train_baseline(warehouse, tables)

    report = (
        baseline.describe_weights(warehouse, model)
        .toPandas()
        .set_index("term")
        .loc[["intercept", *PROFILE]]
    )
    assert report.weight.to_numpy() == pytest.approx(expected_weights, rel=0.002)
    assert report.feature_stddev[1:].to_numpy() == pytest.approx(
        loans[PROFILE].astype(float).std(ddof=0).to_numpy()
    )
    assert set(report.training_rows) == {len(loans)}

    is_unseen = "application_id NOT IN (SELECT application_id FROM fact_applications)"
    staged = conn.sql(
        f"SELECT *, ({MATURED} AND {is_unseen}) IS TRUE AS judged FROM staged_applications"
    ).df()
    contributions = standardize(staged, loans) * expected_weights[1:]
    staged["p"] = sigmoid(expected_weights[0] + contributions.sum(axis=1))
    explanations = baseline.explain_scores(model, tables[STAGING]).toPandas()
    pivoted = explanations.pivot(index="application_id", columns="feature").loc[
        staged.application_id
    ]
    assert np.allclose(pivoted.contribution[PROFILE], contributions, rtol=0.002)
    assert np.allclose(pivoted.default_probability.T, staged.p, rtol=0.002)
    ranked = explanations.sort_values(
        ["application_id", "contribution", "feature"], ascending=[True, False, True]
    )
    assert ranked.reason_rank.tolist() == list(range(1, 10)) * len(staged)

    holdout = staged[staged.judged]
    expected_brier = (
        ((holdout.p - holdout.default_90d.astype(float)) ** 2)
        .groupby(holdout.channel)
        .mean()
    )
    metrics = baseline.monitor_baseline(model, tables[STAGING], tables[FACT]).toPandas()
    assert set(metrics.groupby("slice_type").loans.sum()) == {len(holdout)}
    brier_by_channel = (
        metrics[metrics.slice_type == "channel"].set_index("slice_value").brier_score
    )
    assert brier_by_channel.to_dict() == pytest.approx(
        expected_brier.to_dict(), rel=0.002
    )


def test_business_rules_take_precedence_over_model_thresholds(spark):
    cases = [
        ({"education": None, "age": 17}, 0.9, 0.9, "manual_review", "incomplete"),
        ({"age": 81}, 0.9, 0.9, "reject", "ineligible"),
        ({"monthly_income": 0}, 0, 0, "reject", "ineligible"),
        ({}, 0.5, 0.9, "reject", "fraud_risk"),
        ({}, 0.49, 0.3, "reject", "default_risk"),
        ({}, 0.1, 0, "manual_review", "borderline"),
        ({}, 0, 0.15, "manual_review", "borderline"),
        ({"approved": None}, 0.09, 0.14, "approve", "clear"),
    ]
    rows = [
        application(
            str(n),
            fraud_probability=fraud_prob,
            default_probability=default_prob,
            **overrides,
        )
        for n, (overrides, fraud_prob, default_prob, _, _) in enumerate(cases)
    ]
    scored = make_df(
        spark,
        COLUMNS[STAGING]
        | {"fraud_probability": "double", "default_probability": "double"},
        rows,
    )
    actual = values(
        decisions.apply_policy(scored, decisions.DecisionThresholds()),
        "application_id",
        "decision",
        "reason",
    )
    assert [row[1:] for row in actual] == [case[3:] for case in cases]


def test_swap_sets_compare_new_and_historical_decisions(spark):
    history = [
        ("A1", True, True),
        ("A2", True, False),
        ("A3", True, None),
        ("A4", False, True),
        ("A5", None, None),
    ]
    rows = [
        application(app_id, approved=approved, default_90d=defaulted)
        for app_id, approved, defaulted in history
    ]
    staged = make_df(spark, STAGING, rows)
    new_decisions = staged.selectExpr(
        "application_id", "IF(application_id < 'A4', 'reject', 'approve') AS decision"
    )
    assert values(decisions.compute_swap_sets(new_decisions, staged)) == [
        ("approved", "reject", 3, 3000, 2, 1, 50, 1000, 0),
        ("rejected", "approve", 1, 1000, 0, 0, None, 0, 0),
        ("unknown", "approve", 1, 1000, 0, 0, None, 0, 0),
    ]


def lloyd_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
        )
    return distances.min(axis=1).sum()


def test_segments_are_compact_ordered_and_independent_of_partitioning(
    spark, warehouse, awkward_dir
):
    staged = open_tables(spark, awkward_dir)[STAGING]
    actual = (
        segmentation.segment_applications(warehouse, staged)
        .toPandas()
        .set_index("application_id")
        .sort_index()
    )
    applications = (
        connect_duckdb(awkward_dir)
        .sql("FROM staged_applications ORDER BY application_id")
        .df()
    )
    points = standardize(applications, applications)
    centroids = (
        pd.DataFrame(points, columns=PROFILE).groupby(actual.segment.to_numpy()).mean()
    )
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.credit_utilization.is_monotonic_increasing
    )
    assert np.allclose(
        actual.squared_distance, distances[np.arange(len(points)), actual.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.99
    assert actual.squared_distance.sum() <= 1.05 * min(
        lloyd_cost(points, seed) for seed in range(10)
    )
    assert sum(values(warehouse[segmentation.RISK_SEGMENTS_TABLE], "size")) == len(
        points
    )

    repartitioned_result = segmentation.segment_applications(
        warehouse, staged.repartition(5, col("age"))
    )
    assert (
        dict(values(repartitioned_result, "application_id", "segment"))
        == actual.segment.to_dict()
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_no_empty_segments_with_few_distinct_profiles(
    spark, warehouse, distinct_points
):
    rows = [
        application(f"A{n}", credit_utilization=min(n, distinct_points - 1) ** 3 / 1000)
        for n in range(40)
    ]
    segments = values(
        segmentation.segment_applications(warehouse, make_df(spark, STAGING, rows)),
        "segment",
    )
    assert set(segments) == set(range(1, min(distinct_points, 5) + 1))
