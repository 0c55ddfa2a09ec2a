"""Tests for the data quality rules and how they route raw rows."""

import json

import pytest

from loanloom.errors import GateError
from loanloom.plans import raw_log
from loanloom.quality.layer_checks import (
    check_staging_refresh,
    require_reconciled_counts,
)
from loanloom.quality.rules import check_rows, quality_rules
from loanloom.schema.fields import FIELD_NAMES, FIELDS, fields_between
from loanloom.schema.tables import RAW
from tests.samples import application, make_df, values

REJECTION_CASES = [
    ({}, ""),
    ({"uf": " zz ", "channel": " WEB ", "gender": "na", "phone_verified": "Yes"}, ""),
    (
        {
            "age": 18,
            "credit_score_internal": 950,
            "debt_to_income": "2.5",
            "ip_risk_score": 0,
        },
        "",
    ),
    ({"monthly_income": "0.004"}, ""),
    ({"monthly_income": "9999999999.994"}, ""),
    ({"application_id": " "}, "missing_application_id"),
    ({"application_id": "twice"}, "duplicate_application_id"),
    ({"application_id": " twice ", "age": 17}, "duplicate_application_id; invalid_age"),
    ({"application_id": "TWICE"}, ""),
    ({"customer_id": None}, "missing_customer_id"),
    (
        {"source_file": None, "ingested_at": None},
        "missing_source_file; missing_raw_ingested_at",
    ),
    ({"source_file": ""}, ""),
    ({"uf": "SP\n"}, "invalid_uf"),
    ({"age": "30.5", "channel": "fax"}, "invalid_channel; invalid_age"),
    (
        {"age": 81, "credit_score_internal": 249},
        "invalid_age; invalid_credit_score_internal",
    ),
    (
        {"monthly_income": 0, "term_months": 0},
        "invalid_monthly_income; invalid_term_months",
    ),
    ({"credit_utilization": "1.0004"}, "invalid_credit_utilization"),
    ({"previous_defaults": 4}, "defaults_greater_than_previous_loans"),
    ({"previous_defaults": 4, "previous_loans": None}, "invalid_previous_loans"),
    ({"approved_amount": "1000.001"}, "approved_amount_greater_than_requested"),
    (
        {"approved_amount": -1},
        "invalid_approved_amount; approved_application_without_amount",
    ),
    ({"approved": "no"}, "rejected_application_with_approved_amount"),
    ({"monthly_income": "9999999999.995"}, "does_not_fit"),
    ({"customer_id": "C" * 31}, "does_not_fit"),
    ({"customer_id": "C" * 31, "dependents": -1}, "invalid_dependents"),
    *(
        ({name: ""}, f"invalid_{name}")
        for name in fields_between("application_date", "fraud_confirmed")
    ),
]


def test_quality_rules_report_expected_rejection_reasons_in_order(spark):
    rows = [
        application(f"A{n}", batch_id=n) | overrides
        for n, (overrides, _) in enumerate(REJECTION_CASES)
    ]
    actual = values(
        check_rows(make_df(spark, RAW, rows)),
        "int(landed.batch_id)",
        "rejection_reason",
    )
    assert actual == [(n, reason) for n, (_, reason) in enumerate(REJECTION_CASES)]
    assert len(quality_rules()) == 49
    assert set(quality_rules()) <= {
        code for _, reason in REJECTION_CASES for code in reason.split("; ")
    }


def test_as_stored_applies_same_validation_in_single_projection(spark, configure):
    configure("spark.sql.debug.maxToStringFields", 200)
    raw = make_df(
        spark,
        RAW,
        [
            application(f"A{n}", batch_id=n) | overrides
            for n, (overrides, _) in enumerate(REJECTION_CASES)
        ],
    )
    cast_exprs = [f"try_cast({field.name} AS {field.stored_type})" for field in FIELDS]
    expected = values(
        check_rows(raw),
        "landed.batch_id",
        "rejection_reason",
        "rejection_reason = ''",
        *cast_exprs,
    )
    stored = check_rows(raw, as_stored=True)
    assert (
        values(
            stored, "batch_id", "rejection_reason", "raw_record IS NULL", *FIELD_NAMES
        )
        == expected
    )
    plan_lines = stored._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [
        "invalid_age" in line for line in plan_lines if "decimal(38,18)" in line
    ] == [True]


def test_row_count_mismatch_fails_reconciliation():
    with pytest.raises(GateError):
        require_reconciled_counts({"raw_rows": 3, "valid_rows": 1, "rejected_rows": 1})


def test_raw_log_detects_changes_against_previous_delivery_only(
    spark, warehouse, as_if_large
):
    history = [
        (None, 30),
        ("2025-01-01", 30),
        ("2025-01-01", 31),
        ("2025-01-02", 31),
        ("2025-01-03", 30),
    ]
    rows = [
        application("A1", ingested_at=time, batch_id=time, age=age)
        for time, age in history
    ]
    for _ in range(2):
        with warehouse.transaction() as transaction:
            raw_log.append_batches(
                transaction, make_df(spark, RAW, [*rows, application(" ")])
            )
    assert values(
        raw_log.classify_deliveries(warehouse[raw_log.RAW_LOG]),
        "batch_id",
        "change_type",
    ) == [
        (None, "new"),
        ("2025-01-01", "changed"),
        ("2025-01-01", "unchanged"),
        ("2025-01-02", "unchanged"),
        ("2025-01-03", "changed"),
        ("b1", "no_id"),
    ]


def test_raw_log_rejects_batch_split_across_appends(spark, warehouse):
    with warehouse.transaction() as transaction:
        raw_log.append_batches(transaction, make_df(spark, RAW, [application("A1")]))
        for ids in (["A1", "A2"], ["A2"]):
            with pytest.raises(GateError, match="batch b1"):
                raw_log.append_batches(
                    transaction, make_df(spark, RAW, map(application, ids))
                )
