"""Tests for joins and shuffles when the profile and customer dimensions are too large to broadcast."""

from functools import partial

import pytest

from loanloom.marts import definitions
from loanloom.operators.key_ranges import build_key_range_predicate
from loanloom.plans.merges import merge_star
from loanloom.schema.star import (
    CREDIT_PROFILE,
    CUSTOMER,
    DIGITAL_RISK,
    DIMENSIONS,
    FACT,
)
from loanloom.schema.tables import STAGING
from tests.samples import application, make_df, values
from tests.test_merges import append_tables, stored

valid_fact_row = partial(stored, date_key=20241230)


@pytest.fixture
def large_star(spark, warehouse, configure):
    """Build a synthetic star schema whose three large dimensions repeat the same attributes for keys 1 to 20,000."""
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    with warehouse.transaction() as transaction:
        for dimension in DIMENSIONS:
            rows = make_df(spark, dimension.table, [valid_fact_row(0, "")])
            if dimension in (CUSTOMER, CREDIT_PROFILE, DIGITAL_RISK):
                rows = (
                    spark.range(1, 20_001, numPartitions=1)
                    .toDF(dimension.key)
                    .crossJoin(rows.drop(dimension.key))
                )
            transaction.append(dimension.table, rows)
    rows = [
        valid_fact_row(1, "A1"),
        valid_fact_row(2, "A2", digital_risk_key=77),
        valid_fact_row(3, "A3", credit_profile_key=30_000),
    ]
    append_tables(warehouse, {FACT: rows})
    return warehouse


def physical_plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_key_range_predicate_is_exact_or_none(spark, as_if_large):
    def make_keys_df(keys):
        return make_df(spark, {"k": "bigint"}, [{"k": key} for key in keys])

    keys = [-(2**63), *range(-70, 5), 7, *range(64, 256), 2**63 - 1]
    predicate = build_key_range_predicate(make_keys_df([None, *keys]), "k")
    assert (
        values(make_keys_df({None, *keys, *range(-99, 300)}).filter(predicate), "k")
        == keys
    )
    assert build_key_range_predicate(make_keys_df([1, 1, 3]), "k") is None
    assert build_key_range_predicate(make_keys_df(range(0, 200, 2)), "k") is None


def test_merge_projects_profile_keys_instead_of_attributes_and_compares_by_value(
    spark, large_star, written_plans, configure
):
    configure("spark.sql.debug.maxToStringFields", 200)
    append_tables(large_star, {FACT: [valid_fact_row(4, "A4")]})
    staged_df = make_df(
        spark,
        STAGING,
        [*map(application, ["A1", "A2", "A3"]), application("A4", previous_loans=9)],
    )
    with large_star.transaction() as transaction:
        changes_df = merge_star(transaction, staged_df)
    assert values(changes_df, "application_id", "merge_action") == [
        ("A3", "update"),
        ("A4", "update"),
    ]
    source_projections = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if " AS offer#" in line
    ]
    assert source_projections and not [
        line for line in source_projections if "previous_loans" in line
    ]


def test_small_dimensions_are_broadcast_after_shuffle_joins(large_star):
    fact_df = (
        large_star[FACT]
        .drop(CUSTOMER.key)
        .crossJoin(large_star[CUSTOMER.table].select(CUSTOMER.key))
    )
    with large_star.transaction() as transaction:
        transaction.replace(FACT, fact_df)
    applications_df = definitions.build_application_view(large_star)
    broadcast_flags_top_down = [
        "Broadcast" in line for line in physical_plan(applications_df) if "Join" in line
    ]
    assert broadcast_flags_top_down == [True] * 3 + [False] * 3
    assert applications_df.count() == 40_000
