"""Streaming jobs for default and fraud outcome events, which may be duplicated, reversed or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.sql import to_aliased_columns, struct_of
from loanloom.operators.counters import union_by_name
from loanloom.operators.joins import lookup_join, prefilter_by_key_range
from loanloom.plans.outcomes import EVENT_ORDER, IS_USABLE_EVENT
from loanloom.schema.fields import OUTCOMES
from loanloom.schema.tables import OUTCOME_EVENTS, STAGING
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import Tables
from loanloom.sources.updates import upsert_aggregates
from loanloom.sources.warehouse import Transaction, Warehouse
from loanloom.streaming.sink import read_inbox, start_stream

CURRENT_OUTCOMES = "current_outcomes"
USABLE_EVENTS = "usable_outcome_events"
UNUSABLE_EVENTS = "unusable_outcome_events"

ALERTS = "early_loss_alerts"
WATCHED_LOANS = "watched_loans"
ADVERSE_EVENTS = "adverse_outcome_events"

# An adverse event triggers an alert if it is reported within this many days of the application.
ALERT_DAYS = 120


def _append_new_events(
    transaction: Transaction, table_name: str, events_df: DataFrame
) -> DataFrame:
    """Deduplicate events, then append and return those not already in the table."""
    events_df = events_df.select(
        "event_id", "application_id", "outcome_type", "outcome_value", "reported_at"
    ).distinct()
    if table_name in transaction:
        events_df = materialize(events_df)
        existing_ids_df = prefilter_by_key_range(
            transaction[table_name].select("event_id"), events_df, ["event_id"]
        )
        events_df = events_df.join(existing_ids_df, "event_id", "left_anti")
    return transaction.append(table_name, events_df)


def start_current_outcomes(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each application's latest default and fraud outcomes, and quarantine invalid events."""

    def merge_states(state_df: DataFrame) -> DataFrame:
        agg_exprs = {
            **{name: f"max({name})" for name in OUTCOMES},
            "event_count": "sum(event_count)",
        }
        return state_df.groupBy("application_id").agg(*to_aliased_columns(agg_exprs))

    def process_batch(transaction: Transaction, events_df: DataFrame) -> None:
        transaction.append(
            UNUSABLE_EVENTS, events_df.filter(f"NOT ({IS_USABLE_EVENT})")
        )
        new_events_df = _append_new_events(
            transaction, USABLE_EVENTS, events_df.filter(IS_USABLE_EVENT)
        )
        outcome_struct = struct_of([*EVENT_ORDER, "outcome_value"])
        updates_df = new_events_df.selectExpr(
            "application_id",
            *(
                f"IF(outcome_type = '{name}', {outcome_struct}, NULL) AS {name}"
                for name in OUTCOMES
            ),
            "1L AS event_count",
        )
        upsert_aggregates(
            transaction, CURRENT_OUTCOMES, updates_df, "application_id", merge_states
        )

    return start_stream(
        CURRENT_OUTCOMES,
        read_inbox(warehouse.spark, inbox, OUTCOME_EVENTS),
        warehouse,
        process_batch,
        every,
    )


def get_current_outcomes(tables: Tables) -> DataFrame:
    """Return each application's current outcomes, event count and latest report time."""
    return tables[CURRENT_OUTCOMES].selectExpr(
        "application_id",
        *(f"{name}.outcome_value AS {name}" for name in OUTCOMES),
        "event_count",
        f"greatest({', '.join(f'{name}.reported_at' for name in OUTCOMES)}) AS last_reported_at",
    )


def start_early_loss_alerts(
    warehouse: Warehouse,
    application_inbox: str,
    event_inbox: str,
    every: str | None = None,
) -> StreamingQuery:
    """Emit one alert per default or fraud event reported within ``ALERT_DAYS`` of an approved application.

    Either side may arrive first, with unbounded delay. A stream-stream join would keep both in executor state
    indefinitely and send all events for a join key to one task, so both sides are stored as tables. A pair is
    joined in the micro-batch where its second side arrives.
    """
    loans_df = read_inbox(warehouse.spark, application_inbox, STAGING).filter(
        "approved"
    )
    loans_df = loans_df.select(
        "application_id", "customer_id", "application_date", "approved_amount"
    )
    events_df = read_inbox(warehouse.spark, event_inbox, OUTCOME_EVENTS).filter(
        f"{IS_USABLE_EVENT} AND outcome_value"
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        previous_events_df = (
            transaction[ADVERSE_EVENTS] if ADVERSE_EVENTS in transaction else None
        )
        new_loans_df = transaction.append(
            WATCHED_LOANS, batch_df.filter("event_id IS NULL").select(loans_df.columns)
        )
        new_events_df = _append_new_events(
            transaction, ADVERSE_EVENTS, batch_df.filter("event_id IS NOT NULL")
        )
        alerts_df = _build_alerts(
            new_events_df,
            prefilter_by_key_range(
                transaction[WATCHED_LOANS], new_events_df, ["application_id"]
            ),
        )
        if previous_events_df is not None:
            alerts_df = alerts_df.union(
                _build_alerts(
                    prefilter_by_key_range(
                        previous_events_df, new_loans_df, ["application_id"]
                    ),
                    new_loans_df,
                )
            )
        transaction.append(ALERTS, alerts_df)

    return start_stream(
        ALERTS, union_by_name([loans_df, events_df]), warehouse, process_batch, every
    )


def _build_alerts(events_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        events_df, loans_df, ["application_id"], "inner", spread_by="event_id"
    ).selectExpr(
        "event_id",
        "application_id",
        "customer_id",
        "approved_amount",
        "outcome_type",
        "reported_at",
        "datediff(to_date(reported_at), application_date) AS days_to_report",
    )
    return joined_df.filter(f"days_to_report BETWEEN 0 AND {ALERT_DAYS}")
