"""End-to-end tests of the warehouse lifecycle through the CLI."""

import inspect

from loanloom.cli import discover_jobs, main
from loanloom.schema.tables import OUTCOME_EVENTS, STAGING
from tests.samples import (
    application,
    csv_record,
    make_event,
    make_df,
    values,
    write_csv,
)


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    assert all(inspect.getdoc(job) for job in discover_jobs().values())


def test_report_reflects_bootstrap_incremental_load_and_late_outcomes(
    spark, tmp_path, capsys
):
    warehouse_dir, events_dir, pending_dir, report_dir = (
        str(tmp_path / name) for name in ("warehouse", "events", "waiting", "report")
    )
    history_dir = write_csv(
        tmp_path / "history" / "a.csv", [csv_record("A1"), csv_record("A2")]
    )
    inbox_dir = write_csv(
        tmp_path / "inbox" / "b.csv",
        [csv_record("A2", risk_band="C"), csv_record("A3", default_90d="")],
    )
    make_df(
        spark, OUTCOME_EVENTS, [make_event(1, "A3", True, "2025-04-01")]
    ).write.parquet(events_dir)
    make_df(spark, STAGING, [application("A4", age=17)]).write.parquet(pending_dir)

    for command in (
        ["bootstrap", "--input", history_dir, "--schema", "daily"],
        ["stream", "csv", "--inbox", inbox_dir],
        ["incremental"],
        ["outcomes", "--events", events_dir],
        ["publish", "--schema", "daily"],
        ["train", "--holdout-from", "2025-01-01"],
        ["decide", "--applications", pending_dir],
        ["status"],
        ["compact", "raw_applications"],
        ["unused"],
    ):
        assert main([*command, "--warehouse", warehouse_dir]) == 0
    stdout = capsys.readouterr().out
    assert "1 applications changed" in stdout and "ineligible" in stdout

    assert (
        main(
            [
                "run",
                "risk_band_analysis",
                "--tables",
                warehouse_dir,
                "--output",
                report_dir,
            ]
        )
        == 0
    )
    for bands_df in (
        spark.read.parquet(report_dir),
        spark.table("daily.vw_credit_risk_analysis"),
    ):
        assert values(
            bands_df, "risk_band", "total_applications", "default_rate_90d_pct"
        ) == [("B", 2, 50), ("C", 1, 0)]


def test_failed_quality_gate_exits_nonzero_only_in_strict_mode(spark, empty_dir):
    command = ["run", "analytics_gate", "--tables", empty_dir]
    assert (main(command), main([*command, "--strict"])) == (0, 1)


def test_rejected_load_exits_nonzero(spark, tmp_path, capsys):
    input_dir = write_csv(tmp_path / "in" / "header_only.csv", [])
    assert (
        main(
            [
                "bootstrap",
                "--input",
                input_dir,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
        == 1
    )
    assert "could be landed" in capsys.readouterr().err
