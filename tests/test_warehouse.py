"""Tests for warehouse commits, upserts and scratch space."""

from pathlib import Path

import pytest

from loanloom.errors import ConcurrentWriteError
from loanloom.schema.star import FACT
from loanloom.session import concurrently
from loanloom.sources.scratch import (
    materialize,
    compute_and_materialize,
    temporary_tables,
)
from loanloom.sources.updates import upsert_aggregates, upsert_rows
from loanloom.sources.warehouse import Warehouse, open_tables
from tests.samples import make_df, values


def rows(spark, start: int, end: int, tag: str):
    return spark.range(start, end, numPartitions=1).selectExpr("id", f"'{tag}' AS tag")


def test_multi_table_transaction_is_atomic(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("left", rows(spark, 0, 1, "old"))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.replace("left", rows(spark, 0, 1, "new"))
        transaction.replace("right", rows(spark, 0, 1, "new"))
        assert values(transaction["left"], "tag") == ["new"]
        raise ZeroDivisionError
    reopened = Warehouse(spark, warehouse.root)
    assert values(reopened["left"], "tag") == ["old"] and "right" not in reopened


def test_reader_has_snapshot_isolation(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("t", rows(spark, 0, 1, "old"))
    reader = open_tables(spark, warehouse.root)
    with warehouse.transaction() as transaction:
        transaction.replace("t", rows(spark, 0, 1, "new"))
    assert values(reader["t"], "tag") == ["old"] and values(warehouse["t"], "tag") == [
        "new"
    ]
    assert warehouse.unused_folders() == reader.tables["t"].paths


def test_conflicting_commit_to_same_table_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_writer:
        slow_writer.append("t", rows(spark, 0, 1, "slow"))
        with Warehouse(spark, warehouse.root).transaction() as fast_writer:
            fast_writer.append("t", rows(spark, 0, 1, "fast"))
    assert values(warehouse["t"], "tag") == ["fast"]


def test_concurrent_writes_to_different_tables_all_commit(spark, warehouse):
    def write(name: str) -> None:
        with warehouse.transaction() as transaction:
            transaction.replace(name, rows(spark, 0, 1, name))
            transaction.epochs[name] = 0

    concurrently(spark, write, "abcd")
    assert (
        warehouse.snapshot().tables.keys()
        == warehouse.snapshot().epochs.keys()
        == set("abcd")
    )


def test_upserts_overwrite_matching_rows_and_keep_small_table_compacted(
    spark, warehouse
):
    steps = [
        (0, 4, "a", "aaaa"),
        (1, 3, "b", "abba"),
        (2, 5, "c", "abccc"),
        (0, 1, "d", "dbccc"),
    ]
    for start, end, tag, expected_tags in steps:
        with warehouse.transaction() as transaction:
            updates = rows(spark, start, end, tag).selectExpr("*", "1 AS why")
            written = upsert_rows(transaction, "t", updates, ["id"], ["why"])
        assert written.count() == end - start
        assert values(warehouse["t"]) == list(enumerate(expected_tags))
    assert len(warehouse.snapshot().tables["t"].paths) == 1


def test_small_upsert_rewrites_only_files_with_matching_keys(
    spark, warehouse, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 5000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    file_sets = []
    for ids in (spark.range(8000), spark.range(3, 8000, 7990)):
        with warehouse.transaction() as transaction:
            counts = ids.selectExpr("id", "1L AS n")
            upsert_aggregates(
                transaction,
                "state",
                counts,
                "id",
                lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
            )
        file_sets.append(set(warehouse["state"].inputFiles()))
    assert (len(file_sets[0]), len(file_sets[0] & file_sets[1])) == (8, 6)
    assert warehouse["state"].count() == 8000 and values(
        warehouse["state"].filter("n = 2"), "id"
    ) == [3, 7993]
    assert warehouse.unused_folders() == []


def test_upsert_updates_table_seeded_from_partitioned_source(
    spark, warehouse, tmp_path, as_if_large
):
    existing = make_df(
        spark,
        FACT,
        [
            {"application_key": key, "date_key": key, "term_months": 12}
            for key in (1, 2)
        ],
    )
    existing.write.partitionBy("date_key").parquet(str(tmp_path / f"{FACT}.parquet"))
    with warehouse.start_from(
        open_tables(spark, str(tmp_path)), FACT
    ).transaction() as transaction:
        upsert_rows(
            transaction,
            FACT,
            make_df(spark, FACT, [{"application_key": 2}]),
            ["application_key"],
        )
    assert values(warehouse[FACT], "application_key", "date_key", "term_months") == [
        (1, 1, 12),
        (2, None, None),
    ]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append("t", rows(spark, 0, 1, "a"))
        with pytest.raises(ValueError):
            transaction.append("t", spark.range(1))


def test_replacing_seeded_table_leaves_source_files_unchanged(
    spark, warehouse, awkward_dir
):
    source_path = Path(awkward_dir, f"{FACT}.parquet")
    original_bytes = source_path.read_bytes()
    with warehouse.start_from(
        open_tables(spark, awkward_dir), FACT
    ).transaction() as transaction:
        transaction.replace(FACT, transaction[FACT].filter("false"))
    assert warehouse[FACT].isEmpty() and source_path.read_bytes() == original_bytes


def test_cleanup_removes_only_tables_created_in_temporary_scope(spark):
    def get_first_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    retained_file = get_first_file(materialize(spark.range(3)))
    with temporary_tables(spark):
        temp_files = [
            get_first_file(df)
            for df in concurrently(spark, materialize, [spark.range(3)] * 2)
        ]
        assert all(path.exists() for path in temp_files)
    result = compute_and_materialize(
        spark,
        lambda: temp_files.append(
            get_first_file(temp_df := materialize(spark.range(3)))
        )
        or temp_df,
    )
    assert (
        retained_file.exists()
        and result.count() == 3
        and not any(path.exists() for path in temp_files)
    )
