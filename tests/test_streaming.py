"""Tests that streams process rows exactly once despite failures and out-of-order arrival."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.models import baseline
from loanloom.schema.tables import OUTCOME_EVENTS, RAW, STAGING
from loanloom.sources.files import Files
from loanloom.sources.warehouse import open_tables
from loanloom.streaming import ingest, jobs, monitors, outcomes
from loanloom.streaming.sink import MAX_BYTES_SETTING
from tests.samples import (
    application,
    csv_record,
    make_event,
    make_df,
    values,
    write_csv,
)


@pytest.fixture
def inbox(tmp_path):
    def ensure_dir(name: str) -> str:
        (tmp_path / name).mkdir(exist_ok=True)
        return str(tmp_path / name)

    return ensure_dir


@pytest.fixture
def deliver(spark, inbox):
    def write(table: str, *rows: dict) -> str:
        make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            inbox(table)
        )
        return inbox(table)

    return write


@pytest.fixture
def crash_at_commit(monkeypatch):
    """Run a stream that fails just before or after its warehouse commit, so Spark replays the batch on restart."""
    original_rename = Files.rename

    def run(start_query, committed: bool) -> None:
        def failing_rename(files: Files, source: str, target: str) -> None:
            if committed:
                original_rename(files, source, target)
            raise OSError("the machine is gone")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Files, "rename", failing_rename)
            start_query().awaitTermination()

    return run


@pytest.mark.parametrize("committed", [False, True])
def test_files_are_ingested_exactly_once_after_crash(
    warehouse, inbox, crash_at_commit, committed
):
    input_dir = write_csv(
        Path(inbox("csv"), "a.csv"), [csv_record("A1"), csv_record("A1")]
    )
    write_csv(Path(input_dir, "b.csv"), [csv_record("B1"), "made up, and too short"])
    crash_at_commit(lambda: ingest.start_csv_ingest(warehouse, input_dir), committed)
    ingest.start_csv_ingest(warehouse, input_dir).awaitTermination()
    landed_files = values(
        ingest.describe_landed_files(warehouse),
        "source_file",
        "accepted",
        "landed_rows",
    )
    assert landed_files == [("a.csv", True, 2), ("b.csv", False, 0)]


def test_rate_limited_backlog_does_not_split_files_or_source_batches(
    spark, warehouse, inbox, configure
):
    configure(MAX_BYTES_SETTING, 1)
    for name in ("a [1].csv", "b.csv", "_late.csv"):
        write_csv(Path(inbox("csv"), name), [csv_record("A1")])
    ingest.start_csv_ingest(warehouse, inbox("csv")).awaitTermination()
    assert values(warehouse["file_verdicts"], "verdict") == [
        "accepted",
        "accepted",
        "hidden_name",
    ]
    assert len(set(values(warehouse[RAW], "batch_id"))) == 2

    for _ in range(2):
        make_df(spark, RAW, [application("A1")]).write.mode("append").parquet(
            f"{inbox(RAW)}/b1"
        )
    ingest.start_application_ingest(warehouse, inbox(RAW)).awaitTermination()
    assert values(warehouse[ingest.INCREMENT_COUNTS]) == [(0, 2, 0, 2), (1, 0, 0, 0)]


def test_checkpoint_mismatch_raises_instead_of_skipping_rows(warehouse, deliver):
    with warehouse.transaction() as transaction:
        transaction.epochs[monitors.DAILY_KPIS] = {
            "query_id": "of a lost checkpoint",
            "epoch": 5,
        }
    with pytest.raises(StreamingQueryException, match="is not the checkpoint"):
        monitors.start_daily_kpis(
            warehouse, deliver(STAGING, application("A1"))
        ).awaitTermination()


def test_aggregate_state_recovers_from_crash_and_accepts_late_data(
    warehouse, deliver, crash_at_commit
):
    input_dir = deliver(
        STAGING, application("A1", application_date="2020-01-01"), application("A2")
    )
    crash_at_commit(
        lambda: monitors.start_daily_kpis(warehouse, input_dir), committed=True
    )
    deliver(STAGING, application("A3", application_date="2020-01-01", approved=False))
    monitors.start_daily_kpis(warehouse, input_dir).awaitTermination()
    assert values(
        warehouse[monitors.DAILY_KPIS], "total_applications", "approval_rate_pct"
    ) == [(1, 100), (2, 50)]


def test_out_of_order_version_is_counted_but_does_not_overwrite_latest(
    warehouse, deliver
):
    for row in (
        application("A1", batch_id="b2", default_90d=""),
        application("A1", batch_id=None, default_90d="1"),
    ):
        ingest.start_application_ingest(warehouse, deliver(RAW, row)).awaitTermination()
    assert values(
        warehouse[ingest.CURRENT_APPLICATIONS], "batch_id", "default_90d", "versions"
    ) == [("b2", None, 2)]
    assert values(warehouse[ingest.INCREMENT_COUNTS]) == [(0, 1, 1, 0), (1, 1, 1, 0)]


def test_duplicate_and_stale_events_do_not_overwrite_current_outcome(
    warehouse, deliver
):
    reversal = make_event(2, "A1", False, "2025-03-01")
    stale_event = make_event(1, "A1", True, "2025-02-01")
    null_key_event = make_event(3, None, True, "2025-04-01")
    for events in ([reversal, reversal], [stale_event, reversal, null_key_event]):
        outcomes.start_current_outcomes(
            warehouse, deliver(OUTCOME_EVENTS, *events)
        ).awaitTermination()
    current = outcomes.get_current_outcomes(warehouse)
    assert values(current, "default_90d", "fraud_confirmed", "event_count") == [
        (False, None, 2)
    ]
    assert values(warehouse[outcomes.UNUSABLE_EVENTS], "event_id") == [3]


def test_alert_is_emitted_once_regardless_of_arrival_order(warehouse, inbox, deliver):
    early_event = make_event(1, "A2", True, "2024-12-30")
    batches = [
        (
            [application("A1"), application("A3", approved=False)],
            [early_event, make_event(2, "A3", True, "2025-01-01")],
        ),
        (
            [application("A2")],
            [
                early_event,
                make_event(3, "A1", True, "2025-04-29 23:59:59"),
                make_event(4, "A1", True, "2025-04-30"),
            ],
        ),
    ]
    for applications, events in batches:
        input_dirs = deliver(STAGING, *applications), deliver(OUTCOME_EVENTS, *events)
        outcomes.start_early_loss_alerts(warehouse, *input_dirs).awaitTermination()
    assert values(warehouse[outcomes.ALERTS], "event_id", "days_to_report") == [
        (1, 0),
        (3, 120),
    ]


def test_streaming_scores_match_batch_scores(spark, warehouse, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    batch_scores = baseline.score_applications(
        baseline.train_baseline(warehouse, tables), tables[STAGING]
    )
    columns = ("application_id", "missing_features", "round(default_probability, 9)")
    assert values(jobs.stream_credit_scoring(spark, awkward_dir), *columns) == values(
        batch_scores, *columns
    )
