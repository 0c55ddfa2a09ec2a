"""End-to-end tests for the model jobs: output schema, grain and data leakage."""

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from loanloom.models import oversight
from loanloom.schema.star import FACT
from loanloom.schema.tables import OUTCOME_EVENTS, STAGING
from tests.samples import application, make_event, make_df, values

DECISION_COLUMNS = {
    **dict.fromkeys(
        ("application_id", "decision", *oversight.VERSION_COLUMNS), "string"
    ),
    **dict.fromkeys(("default_probability", "fraud_probability"), "double"),
}


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def staged(tables) -> pd.DataFrame:
    return pd.read_parquet(f"{tables}/{STAGING}.parquet")


def make_decision(application_id: str, decision: str, probability: float) -> dict:
    probabilities = dict.fromkeys(
        ("default_probability", "fraud_probability"), probability
    )
    versions = dict.fromkeys(oversight.VERSION_COLUMNS, "v")
    return {
        "application_id": application_id,
        "decision": decision,
        **versions,
        **probabilities,
    }


def test_monitoring_metrics_match_hand_computed_values(spark):
    loans = {
        "A": (0.1, {}),
        "B": (0.4, {}),
        "C": (0.4, {"default_90d": None}),
        "D": (0.9, {"approved": False}),
    }
    loans["E"] = (1, {})
    staged_df = make_df(
        spark,
        STAGING,
        [application(app_id, **changes) for app_id, (_, changes) in loans.items()],
    )
    decisions_df = make_df(
        spark,
        DECISION_COLUMNS,
        [
            make_decision(app_id, "approve", probability)
            for app_id, (probability, _) in loans.items()
        ],
    )
    events_df = make_df(
        spark,
        OUTCOME_EVENTS,
        [
            make_event(1, "C", False, "2025-02-01"),
            make_event(2, "C", True, "2025-03-01"),
        ],
    )
    default_metrics, fraud_metrics = values(
        oversight.monitor_models(
            decisions_df, staged_df, events_df, make_df(spark, FACT, [application("E")])
        )
    )
    assert default_metrics[:6] == ("default", "v", date(2024, 12, 1), 4, 3, 1)
    assert default_metrics[6:] == pytest.approx(
        (1 / 3, 0.3, (0.01 + 0.16 + 0.36) / 3, 0.75)
    )
    assert fraud_metrics[3:] == pytest.approx((4, 4, 0, 0, 0.45, 1.14 / 4, None))


def test_fairness_metrics_match_hand_computed_values(spark):
    applicants = [("F", "approve", False)] * 24 + [("F", "reject", True)] * 6
    applicants += [
        ("M", "approve", True),
        ("M", "manual_review", False),
        (None, "approve", None),
    ]
    staged_df = make_df(
        spark,
        STAGING,
        [
            application(i, gender=row[0], default_90d=row[2])
            for i, row in enumerate(applicants)
        ],
    )
    decisions_df = make_df(
        spark,
        DECISION_COLUMNS,
        [make_decision(i, row[1], 0) for i, row in enumerate(applicants)],
    )
    gender_metrics_df = (
        oversight.audit_fairness(decisions_df, staged_df)
        .where("attribute = 'gender'")
        .drop("attribute")
    )
    assert values(gender_metrics_df) == [
        (None, 1, 1, 0, 0, 1, 1.25, 0, 0, None, None, "v", "v"),
        ("F", 30, 24, 0, 6, 0.8, 1, 24, 6, 1, 0, "v", "v"),
        ("M", 2, 1, 1, 0, 0.5, 0.625, 1, 1, 0, 1, "v", "v"),
    ]
