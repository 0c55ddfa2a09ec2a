"""Tests for approximate aggregates against exact results, and for numerical edge cases in statistics."""

import math

import numpy as np
import pytest

from loanloom.analytics import jobs
from loanloom.analytics.monitoring import compute_auc_ks, compute_monthly_psi
from loanloom.analytics.sketches import PERCENTILES, QUANTILE_MEASURES
from loanloom.operators.correlation import compute_correlations
from loanloom.schema.tables import STAGING
from tests.compare import connect_duckdb
from tests.samples import application, make_df, values


@pytest.fixture
def tables_dir(data_dir) -> str:
    """Use the largest sample dataset, where sketch results are approximate rather than exact."""
    return str(data_dir / "sf0.1")


def test_approx_distinct_customers_is_within_five_percent(spark, tables_dir):
    exact_rows = (
        connect_duckdb(tables_dir)
        .sql(
            """SELECT date_trunc('month', application_date)::DATE AS month, channel, count(*), count(DISTINCT customer_id)
           FROM staged_applications GROUP BY CUBE (month, channel) ORDER BY ALL NULLS FIRST"""
        )
        .fetchall()
    )
    for estimated, exact in zip(
        values(jobs.approx_distinct_customers(spark, tables_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:3] == exact[:3] and abs(estimated[3] - exact[3]) <= max(
            2, 0.05 * exact[3]
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables_dir):
    duck = connect_duckdb(tables_dir)
    sorted_values = {}
    for name in QUANTILE_MEASURES:
        query = f"""SELECT risk_band, list({name} ORDER BY {name})
                        FROM staged_applications WHERE {name} IS NOT NULL GROUP BY risk_band"""
        sorted_values |= {
            (band, name): band_values
            for band, band_values in duck.sql(query).fetchall()
        }
    estimates = jobs.approx_amount_quantiles(spark, tables_dir).collect()
    assert len(estimates) == len(sorted_values) * len(PERCENTILES)
    for band, measure, percentile, count, estimate in estimates:
        min_rank = math.floor((percentile / 100 - 0.005) * count)
        max_rank = math.ceil((percentile / 100 + 0.005) * count)
        assert (
            count == len(sorted_values[band, measure])
            and estimate
            in sorted_values[band, measure][max(min_rank - 1, 0) : max_rank]
        )


def test_approx_frequent_customers_finds_all_heavy_hitters_within_error_bound(
    spark, tables_dir
):
    query = "SELECT trim(customer_id, ' ') AS id, count(*) FROM raw_applications WHERE id <> '' GROUP BY id"
    counts = dict(connect_duckdb(tables_dir).sql(query).fetchall())
    total = sum(counts.values())
    estimates = jobs.approx_frequent_customers(spark, tables_dir).collect()
    assert {row.customer_id for row in estimates} >= {
        customer_id for customer_id, count in counts.items() if count >= 0.005 * total
    }
    for customer_id, estimate, total_rows in estimates:
        assert (
            total_rows == total
            and counts[customer_id] >= 0.003 * total
            and abs(estimate - counts[customer_id]) <= 0.001 * total
        )


def test_correlation_uses_pairwise_complete_rows(spark):
    data = {
        "big": [1e10 + 0.25, 1e10 + 0.5, 1e10 + 1.5, 1e10],
        "flat": [0.1, 0.1, 0.1, 7],
        "none": [None] * 4,
        "some": [1, 5, 2, None],
    }
    df = make_df(
        spark,
        dict.fromkeys(data, "double"),
        [dict(zip(data, row)) for row in zip(*data.values())],
    )
    correlations = {
        (a, b): (count, r)
        for a, b, count, r in compute_correlations(
            df.repartition(3), list(data)
        ).collect()
    }
    assert correlations["big", "some"] == (
        3,
        pytest.approx(np.corrcoef([0.25, 0.5, 1.5], [1, 5, 2])[0, 1], rel=1e-12),
    )
    assert correlations["flat", "some"] == (3, None) and correlations[
        "big", "none"
    ] == (0, None)


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    loans = [
        ("mixed", 1, True),
        ("mixed", 2, True),
        ("mixed", 2, False),
        ("mixed", 3, False),
        ("repaid", 1, False),
    ]
    schema = {"book": "string", "points": "int", "defaulted": "boolean"}
    df = make_df(spark, schema, [dict(zip(schema, loan)) for loan in loans])
    assert values(compute_auc_ks(df, "points", "defaulted", ["book"])) == [
        ("mixed", 4, 2, 0.875, 0.5),
        ("repaid", 1, 0, None, None),
    ]


def test_psi_is_zero_when_month_matches_baseline(spark):
    staged_df = make_df(
        spark,
        STAGING,
        [application("A1"), application("A2", risk_band=None, requested_amount=-1)],
    )
    assert (
        values(compute_monthly_psi(staged_df, staged_df), "stability_index")
        == [pytest.approx(0, abs=1e-12)] * 5
    )
    assert (
        values(
            compute_monthly_psi(staged_df.filter("false"), staged_df), "stability_index"
        )
        == [None] * 5
    )
