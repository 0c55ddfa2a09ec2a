"""Audited incremental loads into a published star schema, and post-load reconciliation of its views."""

from pyspark.sql import DataFrame

from loanloom.errors import GateError
from loanloom.functions.sql import quoted
from loanloom.marts.definitions import KPIS_DAILY
from loanloom.marts.publishing import DEFAULT_SCHEMA, published_marts
from loanloom.operators.counters import count_where
from loanloom.plans.audit import audited_run
from loanloom.plans.merges import merge_star
from loanloom.plans.outcomes import IS_USABLE_EVENT, apply_outcomes, restate_daily_kpis
from loanloom.plans.star import refresh_dimension
from loanloom.quality.mart_checks import reconcile_all_marts
from loanloom.schema.star import CALENDAR
from loanloom.sources.warehouse import Warehouse

VIEW_RECONCILIATION = "view_reconciliation"


def load_outcomes(
    warehouse: Warehouse, events_df: DataFrame, resume: bool = False
) -> DataFrame:
    """Apply late-arriving outcomes to the fact table and, if materialized, the daily mart. Returns the changed fact rows."""
    conditions = {
        "raw_rows": "true",
        "valid_rows": IS_USABLE_EVENT,
        "rejected_rows": f"NOT ({IS_USABLE_EVENT})",
    }
    audit = audited_run(warehouse, "outcomes", "incremental", resume=resume)
    with audit as run, warehouse.transaction() as transaction:
        changes_df = apply_outcomes(transaction, events_df)
        if KPIS_DAILY.name in transaction:
            restate_daily_kpis(transaction, changes_df)
        run.close_without_fact(
            transaction, **count_where(events_df, conditions).first().asDict()
        )
    return changes_df


def load_staged(
    warehouse: Warehouse, staged_df: DataFrame, resume: bool = False
) -> DataFrame:
    """Upsert the calendar for the staged date range and merge the staged applications. Returns the changed fact rows."""
    with audited_run(
        warehouse, "merge", "incremental", resume=resume
    ) as run, warehouse.transaction() as transaction:
        refresh_dimension(transaction, CALENDAR, staged_df)
        changes_df = merge_star(transaction, staged_df)
        run.close_without_fact(
            transaction, valid_rows=staged_df.count(), fact_rows=changes_df.count()
        )
    return changes_df


def reconcile_views(
    warehouse: Warehouse, phase: str, schema: str = DEFAULT_SCHEMA, strict: bool = False
) -> DataFrame:
    """Reconcile the counts and amounts of the views, read from the catalog, and log the result under ``phase``.

    If ``strict`` is set, any difference raises ``GateError`` after the result is logged.
    """
    totals_df = reconcile_all_marts(published_marts(warehouse.spark, schema))
    with warehouse.transaction() as transaction:
        totals_df = transaction.append(
            VIEW_RECONCILIATION, totals_df.selectExpr(f"{quoted(phase)} AS phase", "*")
        )
    if strict and (
        mismatches := totals_df.filter("difference != 0")
        .select("mart", "measure", "difference")
        .collect()
    ):
        raise GateError(
            f"the views in {schema} don't reconcile: {[tuple(map(str, row)) for row in mismatches]}"
        )
    return totals_df
