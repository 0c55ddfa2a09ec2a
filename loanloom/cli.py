"""The command line: ``python -m loanloom <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.analytics import jobs as analytics_jobs
from loanloom.errors import GateError, LoanloomError
from loanloom.marts import jobs as mart_jobs
from loanloom.marts.publishing import DEFAULT_SCHEMA, publish, published_schema
from loanloom.models import jobs as model_jobs
from loanloom.models import risk
from loanloom.models.baseline import train_baseline
from loanloom.models.decisions import decide_applications
from loanloom.plans import bootstrap, incremental, refresh
from loanloom.plans import jobs as load_jobs
from loanloom.plans.audit import recent_runs
from loanloom.quality import jobs as quality_jobs
from loanloom.quality.batch_checks import run_batch_gate
from loanloom.schema.tables import AUDIT, COLUMNS, OUTCOME_EVENTS, RAW, STAGING, to_ddl
from loanloom.session import build_session
from loanloom.sources.scratch import temporary_tables
from loanloom.sources.tables import literal_table
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming import ingest, monitors, outcomes, scoring
from loanloom.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]

STREAMS = {
    "csv": ingest.start_csv_ingest,
    "applications": ingest.start_application_ingest,
    "quality": monitors.start_quality_monitor,
    "kpis": monitors.start_daily_kpis,
    "fraud": monitors.start_fraud_windows,
    "outcomes": outcomes.start_current_outcomes,
    "alerts": outcomes.start_early_loss_alerts,
    "scoring": scoring.start_scoring,
}

_MAX_DISPLAY_ROWS = 60


def discover_jobs() -> dict[str, Job]:
    """The public functions of the ``jobs`` modules, by name."""
    return {
        name: function
        for module in (
            load_jobs,
            quality_jobs,
            mart_jobs,
            analytics_jobs,
            model_jobs,
            streaming_jobs,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _enforce_checks(arguments: argparse.Namespace, checks: DataFrame) -> None:
    if (
        arguments.strict
        and "passed" in checks.columns
        and not checks.filter("NOT passed").isEmpty()
    ):
        raise GateError("not all checks passed")


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _read(warehouse: Warehouse, table: str, path: str) -> DataFrame:
    return warehouse.spark.read.schema(to_ddl(COLUMNS[table])).parquet(path)


def _bootstrap(arguments: argparse.Namespace) -> None:
    """Rebuild a warehouse from a folder of CSV files, and publish its marts."""
    warehouse = bootstrap.bootstrap(
        build_session(),
        arguments.input,
        arguments.warehouse,
        arguments.schema,
        resume=arguments.resume,
    )
    _show(bootstrap.describe_warehouse(warehouse))
    _show(warehouse[bootstrap.RELEASE_CHECKS])
    _enforce_checks(arguments, warehouse[bootstrap.RELEASE_CHECKS])


def _incremental(arguments: argparse.Namespace) -> None:
    """Merge the raw batches that are not loaded yet into the star."""
    warehouse = _open_warehouse(arguments)
    raw = _read(warehouse, RAW, arguments.raw) if arguments.raw else None
    print(incremental.load_batches(warehouse, raw, arguments.resume))


def _outcomes(arguments: argparse.Namespace) -> None:
    """Apply late default and fraud findings to the fact."""
    warehouse = _open_warehouse(arguments)
    changes = refresh.load_outcomes(
        warehouse, _read(warehouse, OUTCOME_EVENTS, arguments.events), arguments.resume
    )
    print(f"{changes.count()} applications changed")


def _withdraw(arguments: argparse.Namespace) -> None:
    """Take loaded batches out of the star again, restoring each application's last remaining version."""
    warehouse = _open_warehouse(arguments)
    batches = literal_table(
        warehouse.spark,
        {"batch_id": "string"},
        [{"batch_id": name} for name in arguments.batch],
    )
    _show(
        incremental.withdraw_batches(warehouse, batches, arguments.resume)
        .groupBy("backout_action")
        .count()
    )


def _check(arguments: argparse.Namespace) -> None:
    """Reconcile raw, staging, quarantine and the star for every loaded batch, and the published views."""
    warehouse = _open_warehouse(arguments)
    _show(run_batch_gate(warehouse, arguments.strict).orderBy("passed"))
    if schema := published_schema(warehouse.snapshot()):
        _show(refresh.reconcile_views(warehouse, "checked", schema, arguments.strict))


def _publish(arguments: argparse.Namespace) -> None:
    """Name all layers and marts in the catalog, and check the counts and amounts of the views."""
    warehouse = _open_warehouse(arguments)
    publish(warehouse, arguments.schema)
    checks = bootstrap.check_release(warehouse, arguments.schema)
    _show(checks)
    _show(
        refresh.reconcile_views(
            warehouse, "published", arguments.schema, arguments.strict
        )
    )
    _enforce_checks(arguments, checks)


def _status(arguments: argparse.Namespace) -> None:
    """Show the latest runs of each load."""
    _show(recent_runs(_open_warehouse(arguments)[AUDIT]))


def _compact(arguments: argparse.Namespace) -> None:
    """Rewrite tables that many appends have left in pieces, each as one folder."""
    with _open_warehouse(arguments).transaction() as transaction:
        for table in arguments.table:
            transaction.replace(table, transaction[table])


def _unused(arguments: argparse.Namespace) -> None:
    """List the folders that the warehouse's current state no longer needs. Nothing is deleted."""
    print(*_open_warehouse(arguments).unused_folders(), sep="\n")


def _train(arguments: argparse.Namespace) -> None:
    """Fit the baseline, default and fraud models on the star, save them, and show their hold-out metrics."""
    warehouse = _open_warehouse(arguments)
    train_baseline(warehouse, warehouse)
    with temporary_tables(warehouse.spark):
        dataset = risk.modelling_rows(warehouse)
        for target in (risk.DEFAULT, risk.FRAUD):
            risk.train_model(warehouse, target, dataset, arguments.holdout_from)
            risk.score_holdout(warehouse, target, dataset, arguments.holdout_from)
            _show(warehouse[target.metrics_table])


def _decide(arguments: argparse.Namespace) -> None:
    """Decide applications with the saved models, and log the decisions in the warehouse."""
    warehouse = _open_warehouse(arguments)
    decided = decide_applications(
        warehouse, _read(warehouse, STAGING, arguments.applications)
    )
    _show(decided.groupBy("decision", "reason").count())


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job over its inbox."""
    STREAMS[arguments.name](
        _open_warehouse(arguments), *arguments.inbox, every=arguments.every
    ).awaitTermination()


def _jobs(arguments: argparse.Namespace) -> None:
    """List the jobs that the run command knows, or describe one of them."""
    if arguments.job:
        print(inspect.getdoc(discover_jobs()[arguments.job]))
        return
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a job on a warehouse or a folder of tables, without changing either."""
    spark = build_session()
    with temporary_tables(spark):
        result = discover_jobs()[arguments.job](spark, arguments.tables)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            _show(result)
        _enforce_checks(arguments, result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanloom", description="A Spark warehouse for personal-loan applications."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[argparse.Namespace], None], on_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        if on_warehouse:
            options.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
        if action in (_bootstrap, _publish):
            options.add_argument(
                "--schema",
                default=DEFAULT_SCHEMA,
                help="the catalog schema of the views",
            )
        if action in (_bootstrap, _incremental, _outcomes, _withdraw):
            options.add_argument(
                "--resume",
                action="store_true",
                help="take over a run that was left open",
            )
        if action in (_bootstrap, _check, _publish, _run):
            options.add_argument(
                "--strict",
                action="store_true",
                help="end with an error unless all checks passed",
            )
        return options

    command(_bootstrap).add_argument(
        "--input", required=True, help="a folder of delivered CSV files"
    )
    command(_incremental).add_argument(
        "--raw", help="raw rows as Parquet, to be added to the raw table first"
    )
    command(_outcomes).add_argument(
        "--events", required=True, help="outcome events as Parquet"
    )
    command(_withdraw).add_argument("batch", nargs="+", help="the ids of the batches")
    command(_check)
    command(_publish)
    command(_status)
    command(_compact).add_argument("table", nargs="+")
    command(_unused)
    command(_train).add_argument(
        "--holdout-from",
        required=True,
        type=date.fromisoformat,
        help="the first day that is kept out of training",
    )
    command(_decide).add_argument(
        "--applications", required=True, help="staged applications as Parquet"
    )

    stream = command(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        nargs="+",
        help="the folder; alerts take applications, then events",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default drain and stop",
    )

    command(_jobs, on_warehouse=False).add_argument(
        "job", nargs="?", choices=discover_jobs(), metavar="job"
    )
    run = command(_run, on_warehouse=False)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "--tables",
        required=True,
        help="a warehouse, or a folder of <name>.parquet tables",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result; by default its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return 1 if a gate or an open run refused it."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except LoanloomError as error:
        print(f"loanloom: {error}", file=sys.stderr)
        return 1
    return 0
