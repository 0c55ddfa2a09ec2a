"""Tests for the operators that minimize full-row writes, sorts and shuffles in large loads."""

import re

import pytest

from loanloom.operators.joins import lookup_join
from loanloom.operators.keys import (
    assign_ids_from_positions,
    materialize_positions_by_flag,
)
from loanloom.operators.selection import split_by_keys
from tests.samples import make_df, values


@pytest.fixture
def full_plans(written_plans, configure) -> list[str]:
    configure("spark.sql.debug.maxToStringFields", 200)
    return written_plans


def compares_whole_versions(plan: str) -> bool:
    return re.search(r"max_by\(.*loan_purpose", plan) is not None


def test_assigns_sequential_ids_per_flag_value_without_sorting(spark, full_plans):
    materialized_df = materialize_positions_by_flag(
        spark.range(1000, numPartitions=7).selectExpr(
            "id", "id % 3 = 0 OR id > 700 AS side"
        ),
        "side",
    )
    assert "Sort" not in full_plans[0]
    for subset_df in (
        materialized_df.filter("side"),
        materialized_df.filter("NOT side"),
    ):
        assert values(assign_ids_from_positions(subset_df, "key"), "key", "id") == list(
            enumerate(values(subset_df, "id"), start=1)
        )


def test_split_by_keys_separates_matched_and_unmatched_rows(spark, as_if_large):
    keys = [None, *range(-70, 200)]
    selected_keys = [-65, -1, 0, 63, 64]
    df, keys_df = (
        make_df(spark, {"k": "bigint"}, [{"k": k} for k in ks])
        for ks in (keys, [*selected_keys, 63, 999, None])
    )
    matched_df, unmatched_df = split_by_keys(df, keys_df, "k")
    assert values(matched_df, "k") == selected_keys
    assert values(unmatched_df, "k") == [
        key for key in keys if key not in selected_keys
    ]


def test_lookup_join_handles_composite_key_hash_collisions(spark, as_if_large):
    schema = dict.fromkeys(("a", "b", "c", "label"), "int")
    lookup_df = make_df(spark, schema, [{"a": 1, "label": 1}, {"b": 1, "label": 2}])
    df = make_df(spark, schema, [{"a": 1}, {"b": 1}, {"c": 1}]).drop("label")
    assert len(set(values(df, "xxhash64(a, b, c)"))) == 1
    joined_df = lookup_join(df, lookup_df, ["a", "b", "c"], nulls_match=True)
    assert values(joined_df) == [
        (None, None, 1, None),
        (None, 1, None, 2),
        (1, None, None, 1),
    ]
