"""Test that each mart quality check detects invalid data, since passing on valid data alone proves nothing."""

import re

import pytest
from pyspark.sql.functions import expr

from loanloom.marts.definitions import (
    APPLICATION_360,
    FRAUD_MONITORING,
    KPIS_DAILY,
    MARTS,
    RISK_BAND_ANALYSIS,
    TRAINING_DATASET,
    build_application_view,
)
from loanloom.quality import mart_checks
from loanloom.schema.fields import RISK_BANDS
from loanloom.schema.star import STAR_TABLES
from loanloom.schema.tables import COLUMNS
from tests.samples import application, make_df, values


@pytest.fixture
def marts(spark):
    """Build valid marts from five applications, one per risk band, all on the same date."""
    joined_schema = {
        name: data_type
        for table in STAR_TABLES
        for name, data_type in COLUMNS[table].items()
    }
    rows = [
        application(band, risk_band=band, full_date="2024-12-30") for band in RISK_BANDS
    ]
    view_df = APPLICATION_360.build(make_df(spark, joined_schema, rows))
    return {
        mart: view_df if mart is APPLICATION_360 else mart.build(view_df)
        for mart in MARTS
    }


def override_columns(df, **expressions: str):
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def nonzero_counts(summary_df) -> dict[str, int]:
    return {name: count for name, count in summary_df.first().asDict().items() if count}


def test_release_checks_pass_valid_marts_and_report_failures(marts):
    def get_failed_checks() -> list[str]:
        checks_df = mart_checks.evaluate_release_checks(
            mart_checks.collect_mart_metrics(marts[APPLICATION_360], marts)
        )
        return values(checks_df.filter("NOT passed"), "check_name")

    assert get_failed_checks() == []
    del marts[KPIS_DAILY]
    marts[TRAINING_DATASET] = override_columns(
        marts[TRAINING_DATASET], approved_amount="0", application_id="'same'"
    )
    assert get_failed_checks() == [
        "daily_applications",
        "forbidden_columns",
        "training_distinct_applications",
        "views_present",
    ]


def test_reconciliation_detects_mismatched_total(marts):
    marts[RISK_BAND_ANALYSIS] = override_columns(
        marts[RISK_BAND_ANALYSIS], total_approved_amount="total_approved_amount + 0.01"
    )
    differences_df = mart_checks.reconcile_marts(marts[APPLICATION_360], marts).filter(
        "difference != 0"
    )
    assert values(differences_df, "mart", "measure", "string(difference)") == [
        ("risk_band_analysis", "total_approved_amount", "0.05")
    ]


def test_every_sanity_check_detects_violations(marts):
    assert set(values(mart_checks.check_mart_sanity(marts), "violations")) == {0}
    assert mart_checks.check_band_coverage(marts[RISK_BAND_ANALYSIS]).first().complete
    invalid_marts = {
        KPIS_DAILY: override_columns(
            marts[KPIS_DAILY], application_date="date(NULL)", approval_rate_pct="101"
        ),
        RISK_BAND_ANALYSIS: override_columns(
            marts[RISK_BAND_ANALYSIS],
            risk_band="string(NULL)",
            fraud_rate_pct="-1",
            total_applications="9",
        ),
        FRAUD_MONITORING: override_columns(
            marts[FRAUD_MONITORING],
            uf="string(NULL)",
            fraud_rate_pct="200",
            confirmed_fraud_cases="10",
        ),
    }
    marts_with_duplicates = {mart: df.union(df) for mart, df in invalid_marts.items()}
    violations = values(
        mart_checks.check_mart_sanity(marts_with_duplicates), "violations"
    )
    assert len(violations) == 15 and min(violations) > 0
    assert mart_checks.recompute_daily_rates(invalid_marts[KPIS_DAILY]).first().mismatch
    assert (
        not mart_checks.check_band_coverage(invalid_marts[RISK_BAND_ANALYSIS])
        .first()
        .complete
    )


def test_view_checks_detect_invalid_derived_fields(marts):
    valid_df = marts[APPLICATION_360]
    invalid_df = override_columns(
        valid_df,
        decision_status="IF(risk_band = 'A', NULL, decision_status)",
        installment_to_income="0.0251",
    )
    assert nonzero_counts(mart_checks.check_derived_fields(invalid_df)) == {
        "applications": 5,
        "invalid_decision_status": 1,
        "invalid_installment_to_income": 5,
    }
    summary = mart_checks.check_application_view(valid_df, invalid_df).first()
    assert (summary.invalid_flags, summary.invalid_ratios) == (1, 5)


def test_training_dataset_checks_detect_invalid_eligibility_and_leakage(marts):
    training_df = override_columns(
        marts[TRAINING_DATASET],
        target_fraud_confirmed="IF(application_id = 'A', NULL, false)",
        eligible_default_model="application_id < 'D'",
        eligible_fraud_model="application_id < 'C'",
        decision_status="'approved'",
    )
    summary = mart_checks.check_training_dataset(
        marts[APPLICATION_360], training_df
    ).first()
    assert summary[-5:] == (1, 1, 2, 3, 1)
