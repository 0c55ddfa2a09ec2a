"""Tests for updating an existing star schema: merges, incremental loads and late-arriving outcomes."""

import pytest

from loanloom.errors import GateError
from loanloom.marts.definitions import KPIS_DAILY, build_application_view
from loanloom.plans.merges import merge_dimension, merge_star
from loanloom.plans.star import refresh_star
from loanloom.quality.layer_checks import check_star, list_orphan_keys
from loanloom.schema.star import (
    CALENDAR,
    CREDIT_PROFILE,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT,
    STAR_TABLES,
)
from loanloom.schema.tables import STAGING
from tests.samples import application, make_df, values


def stored(application_key: int, application_id: str, **changes) -> dict:
    """Build a row for any star schema table, with every dimension key defaulting to 1."""
    defaults = dict.fromkeys(DIMENSION_KEYS, 1) | {
        "application_key": application_key,
        "full_date": "2024-12-30",
    }
    return application(application_id, **defaults | changes)


def append_tables(warehouse, rows_by_table: dict[str, list[dict]]) -> None:
    with warehouse.transaction() as transaction:
        for name, rows in rows_by_table.items():
            transaction.append(name, make_df(warehouse.spark, name, rows))


def test_merge_compares_by_value_and_does_not_reuse_orphan_keys(
    spark, warehouse, as_if_large
):
    rows_by_table = {dimension.table: [stored(0, "")] for dimension in DIMENSIONS}
    rows_by_table[CREDIT_PROFILE.table].append(stored(0, "", credit_profile_key=2))
    rows_by_table[FACT] = [
        stored(1, "same", credit_profile_key=2),
        stored(2, "twice"),
        stored(3, "twice", term_months=None),
        stored(4, "repaired", location_key=9),
        stored(5, "orphan", customer_key=2),
    ]
    append_tables(warehouse, rows_by_table)
    rows = [
        *map(application, ["same", "twice", "repaired"]),
        application("new", customer_id="C2", previous_loans=None),
    ]
    staged_df = make_df(spark, STAGING, rows)

    with warehouse.transaction() as transaction:
        changes = merge_star(transaction, staged_df)
    assert values(changes, "application_key", "merge_action") == [
        (3, "update"),
        (4, "update"),
        (6, "insert"),
    ]
    assert values(list_orphan_keys(warehouse)) == [("dim_customer", 2, 1)]

    rows_before_rerun = {table: values(warehouse[table]) for table in STAR_TABLES}
    with warehouse.transaction() as transaction:
        assert merge_star(transaction, staged_df).isEmpty()
    assert rows_before_rerun == {
        table: values(warehouse[table]) for table in STAR_TABLES
    }
    with pytest.raises(GateError):
        check_star(staged_df, warehouse, strict=True)


def test_calendar_merge_assigns_new_key_on_collision(spark, warehouse):
    append_tables(
        warehouse, {CALENDAR.table: [{"date_key": 20241230, "full_date": "2023-12-30"}]}
    )
    with warehouse.transaction() as transaction:
        merge_dimension(
            transaction,
            CALENDAR,
            make_df(spark, STAGING, [application("A1")]),
            first_key=20241231,
        )
    assert len(set(values(warehouse[CALENDAR.table], "date_key"))) == 2


def test_refresh_with_duplicate_application_id_is_not_committed(spark, warehouse):
    with pytest.raises(
        GateError, match="application_id"
    ), warehouse.transaction() as transaction:
        refresh_star(transaction, make_df(spark, STAGING, [application("A1")] * 2))
    assert not warehouse.snapshot().tables
