"""Tests for the generic operators: results against plain Python, and partition balance under key skew."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, spark_partition_id

from loanloom.operators import joins
from loanloom.operators.counters import summarize_uniqueness, row_counts
from loanloom.operators.frequent import frequent_values
from loanloom.operators.joins import filter_existing_keys, lookup_join, lookup_join_all
from loanloom.operators.keys import (
    find_contiguous_ranges,
    assign_ids_from_positions,
    add_sequential_ids,
    materialize_positions,
)
from loanloom.operators.totals import add_running_totals
from loanloom.operators.versions import latest_per_key, get_previous_timestamps
from loanloom.sources.updates import upsert_rows
from tests.samples import make_df, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(9000, numPartitions=16).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )


@pytest.fixture
def labels(spark):
    return spark.range(-2, 9000, 2).selectExpr(
        "nullif(id, -2) AS k", "id * 10 AS label"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_plain_join(
    as_if_large, skewed, labels, how, nulls_match
):
    expected = skewed.join(
        labels.withColumnRenamed("k", "j"),
        expr("k <=> j" if nulls_match else "k = j"),
        how,
    )
    assert values(
        lookup_join(skewed, labels, ["k"], how, nulls_match=nulls_match)
    ) == values(expected.drop("j"))


@pytest.mark.parametrize("spread_by", ["id", "spark_partition_id()"])
def test_lookup_distributes_hot_and_null_keys_across_partitions(
    as_if_large, skewed, labels, spread_by
):
    joined = lookup_join(skewed, labels, ["k"], spread_by=spread_by).select(
        "label", spark_partition_id().alias("task")
    )
    assert max(Counter(row.task for row in joined.collect()).values()) < 9000 / 4


def test_single_sketch_detects_hot_keys_for_multiple_lookups(
    as_if_large, skewed, labels, monkeypatch
):
    sketch_calls = []
    monkeypatch.setattr(
        joins,
        "frequent_values",
        lambda *args: sketch_calls.append(args) or frequent_values(*args),
    )
    df = skewed.selectExpr("*", "IF(id % 3 = 2, 4, id) AS j")
    other_labels = labels.toDF("j", "other")
    joined = lookup_join_all(
        df, [(labels, ["k"]), (other_labels, ["j"])], spread_by="id"
    )
    actual = joined.withColumn("task", spark_partition_id()).collect()

    assert len(sketch_calls) == 1
    assert max(Counter(row.task for row in actual).values()) < 9000 / 4
    expected = (
        df.join(labels, "k", "left")
        .join(other_labels, "j", "left")
        .select(joined.columns)
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, expected.collect())
    )


def test_small_input_pushes_semi_join_below_lookup_aggregation(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    totals = (
        spark.range(100_000).selectExpr("nullif(id div 2, 0) AS k").groupBy("k").count()
    )
    joined = lookup_join(
        spark.range(-1, 2).selectExpr("nullif(id, 0) AS k"),
        totals,
        ["k"],
        nulls_match=True,
    )
    joined.explain()
    plan = capsys.readouterr().out
    assert plan.index("partial_count") < plan.index("LeftSemi, BuildRight")
    assert values(joined) == [(None, 2), (-1, None), (1, 2)]


@pytest.mark.parametrize(("step", "is_joined"), [(1, False), (2, True)])
def test_filter_existing_keys_joins_only_when_keys_have_many_gaps(
    spark, as_if_large, skewed, capsys, step, is_joined
):
    filtered = filter_existing_keys(
        skewed,
        spark.range(100, 200, step).toDF("k"),
        "k",
        spread_by="id",
        source=skewed,
    )
    filtered.explain()
    assert ("Join" in capsys.readouterr().out) == is_joined
    assert values(filtered, "k") == [
        key for key in range(100, 200, step) if key % 3 == 1
    ]


def test_lookup_rejects_mismatched_join_key_types(skewed, labels):
    with pytest.raises(TypeError):
        lookup_join(skewed, labels.withColumn("k", col("k").cast("int")), ["k"])


def test_sequential_ids_follow_sort_order_across_partitions(spark, as_if_large):
    names = spark.range(5000).selectExpr("string(hash(id)) AS name").distinct()
    numbered = values(add_sequential_ids(names, "key", order_by=["name"], start=10))
    assert numbered == list(enumerate(values(names, "name"), start=10))


def test_sequential_ids_stay_contiguous_when_task_retries_reorder_rows(spark):
    def fail_once(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            yield batch[::-1] if is_retry else batch
        if not is_retry:
            raise OSError("the executor is gone")

    numbered = add_sequential_ids(
        spark.range(400, numPartitions=2).mapInArrow(fail_once, "id bigint"), "key"
    )
    assert values(numbered, "key") == values(numbered, "id + 1") == list(range(1, 401))


def test_ids_from_positions_are_contiguous_within_each_group(spark):
    positions = materialize_positions(
        spark.range(1000, numPartitions=7).selectExpr(
            "int(id % 3 = 0 OR id > 700) AS side"
        ),
        "side",
    )
    for side in (0, 1):
        keys = values(
            assign_ids_from_positions(positions.filter(f"side = {side}"), "key"), "key"
        )
        assert keys == list(range(1, len(keys) + 1))


def test_finds_contiguous_key_ranges_across_blocks(spark):
    keys = (
        spark.range(-70_000, 200_000)
        .filter("id NOT IN (5, 6, 8, 131072)")
        .union(spark.sql(f"SELECT {2**63 - 1}"))
    )
    expected_ranges = [
        (-70_000, 4),
        (7, 7),
        (9, 131_071),
        (131_073, 199_999),
        (2**63 - 1, 2**63 - 1),
    ]
    assert find_contiguous_ranges(keys, "id", most=5) == expected_ranges
    assert find_contiguous_ranges(keys, "id", most=4) is None


def test_sequential_ids_handle_empty_input(spark):
    assert add_sequential_ids(spark.range(0), "key").collect() == []


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_cumulative_sum(spark, descending):
    rng = random.Random(3)
    numbers = sorted(
        {0, -(2**62), 2**62, *(rng.randint(-3000, 3000) for _ in range(2000))},
        reverse=descending,
    )
    rows = [
        {"part": part, "x": x, "n": abs(x) % 7} for part in ("a", None) for x in numbers
    ]
    df = make_df(spark, {"part": "string", "x": "bigint", "n": "bigint"}, rows)
    totals = add_running_totals(
        df, "x", {"so_far": "n"}, within=["part"], descending=descending
    )
    sums = list(accumulate(abs(x) % 7 for x in numbers))
    assert values(totals, "x", "so_far", "all_so_far") == sorted(
        [(x, s, sums[-1]) for x, s in zip(numbers, sums)] * 2
    )


def test_latest_per_key_returns_entire_row_and_sorts_nulls_lowest(spark):
    rows = [
        {"k": 1, "a": 1, "b": None, "v": "old"},
        {"k": 1, "a": 1, "b": 0, "v": None},
        {"k": None, "v": "only"},
    ]
    df = make_df(spark, {"k": "int", "a": "int", "b": "int", "v": "string"}, rows)
    assert values(latest_per_key(df, ["k"], ["a", "b"])) == [
        (None, None, None, "only"),
        (1, 1, 0, None),
    ]


def test_upsert_matches_null_keys(spark, warehouse):
    schema = {"k": "int", "v": "string"}
    target = make_df(spark, schema, [{"k": None, "v": "old"}, {"k": 1, "v": "kept"}])
    source = make_df(spark, schema, [{"k": None, "v": "new"}, {"k": 2, "v": "added"}])
    with warehouse.transaction() as transaction:
        for df in (target, source):
            upsert_rows(transaction, "t", df, ["k"])
    assert values(warehouse["t"]) == [(None, "new"), (1, "kept"), (2, "added")]


def test_finds_previous_timestamps_within_and_across_minutes(spark):
    times = [
        None,
        "2024-01-01 08:00:00",
        "2024-01-01 08:00:00.5",
        "2024-03-01 00:00:00",
        "2024-03-02 23:59:59",
    ]
    rows = [{"k": "a", "t": time} for time in times * 2] + [{"k": "b", "t": times[2]}]
    actual = get_previous_timestamps(
        make_df(spark, {"k": "string", "t": "timestamp_ntz"}, rows), "k", "t"
    )
    assert values(actual, "string(previous_time)", "string(t)") == list(pairwise(times))


def test_frequent_value_estimates_stay_within_error_bound(spark):
    df = spark.range(200_000, numPartitions=12).selectExpr(
        "IF(id % 50 = 0, -1, IF(id % 200 = 1, -2, id)) AS v"
    )
    ((value, estimate, total),) = frequent_values(
        df, "v", share=0.01, error=0.002
    ).collect()
    assert (value, total) == (-1, 200_000) and abs(estimate - 4000) <= 400
    assert frequent_values(df.filter("v = -3"), "v", 0.01, 0.002).collect() == []


def test_summaries_count_all_rows_but_only_non_null_ids(skewed):
    assert summarize_uniqueness(skewed, "k").first().asDict() == {
        "distinct_ids": 3001,
        "duplicate_ids": 1,
        "row_count": 9000,
    }
    assert tuple(
        row_counts({"some": skewed, "none": skewed.filter("false")}).first()
    ) == (9000, 0)
