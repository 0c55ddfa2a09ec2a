"""Compare deterministic jobs with their DuckDB reference queries on tables with many nulls and skewed keys."""

import json
from collections import Counter
from pathlib import Path

import pytest

import loanloom
from loanloom.cli import discover_jobs
from loanloom.crosscheck import load_duckdb_sql
from loanloom.schema.fields import FIELD_NAMES
from loanloom.schema.star import CREDIT_PROFILE, DIGITAL_RISK
from tests.compare import assert_same_rows, connect_duckdb

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(
    JOBS.keys()
    & {path.stem for path in Path(loanloom.__file__).parent.glob("*/sql/*.sql")}
)


@pytest.fixture
def duck(awkward_dir):
    return connect_duckdb(awkward_dir)


@pytest.fixture
def run(spark, awkward_dir, duck):
    """Return a function that runs a job and registers its output in DuckDB as ``result``."""

    def run_job(name: str):
        result = JOBS[name](spark, awkward_dir).toArrow()
        duck.register("result", result)
        return result

    return run_job


def run_reference_sql(duck, name: str):
    return duck.sql(load_duckdb_sql(name)).to_arrow_table()


def fetch_first_row(duck, query: str) -> tuple:
    return duck.sql(query).fetchall()[0]


def test_quarantine_preserves_all_rejection_reasons_and_raw_record(run, duck):
    result = run("quarantine_load")
    assert_same_rows(
        result.drop_columns("raw_record"), run_reference_sql(duck, "quarantine_reasons")
    )
    expected_records = duck.sql(
        f"SELECT landed FROM ({load_duckdb_sql('judged_rows')}) WHERE reason IS NOT NULL"
    ).fetchall()
    actual_records = [json.loads(text) for text in result["raw_record"].to_pylist()]
    columns = [*FIELD_NAMES, "source_file", "batch_id"]
    assert Counter(
        tuple(row[name] for name in columns) for row in actual_records
    ) == Counter(tuple(row[name] for name in columns) for (row,) in expected_records)


def test_raw_records_are_classified_and_hashed_by_content(run, duck):
    assert_same_rows(
        run("raw_append_hashed").drop_columns("record_hash"),
        run_reference_sql(duck, "delivery_changes"),
    )
    distinct_count_query = f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(FIELD_NAMES)} FROM raw_applications)"
    assert fetch_first_row(
        duck, "SELECT count(DISTINCT record_hash) FROM result"
    ) == fetch_first_row(duck, distinct_count_query)


@pytest.mark.parametrize(
    "dimension", [CREDIT_PROFILE, DIGITAL_RISK], ids=lambda dimension: dimension.table
)
def test_profile_dimension_assigns_sequential_keys_to_distinct_profiles(
    run, duck, as_if_large, dimension
):
    result = run(f"{dimension.table}_load")
    distinct_profiles = duck.sql(
        f"SELECT DISTINCT {', '.join(dimension.identity)} FROM staged_applications"
    ).to_arrow_table()
    assert_same_rows(result.drop_columns(dimension.key), distinct_profiles)
    assert sorted(result[dimension.key].to_pylist()) == list(
        range(1, result.num_rows + 1)
    )


def assert_one_key_per_profile(duck) -> None:
    for key, profile in (
        ("credit_profile_key", "credit"),
        ("digital_risk_key", "digital"),
    ):
        count_exprs = f"count(DISTINCT {key}), count(DISTINCT {profile}), count(DISTINCT ({key}, {profile}))"
        from_clause = (
            f"result JOIN ({load_duckdb_sql('staged_profiles')}) USING (application_id)"
        )
        assert (
            len(set(fetch_first_row(duck, f"SELECT {count_exprs} FROM {from_clause}")))
            == 1
        )


def test_refreshed_fact_has_dense_keys_and_staged_values(run, duck):
    surrogate_keys = ["application_key", "credit_profile_key", "digital_risk_key"]
    result = run("star_full_refresh")
    assert_same_rows(
        result.drop_columns(surrogate_keys),
        run_reference_sql(duck, "refreshed_fact_values"),
    )
    assert_one_key_per_profile(duck)
    for key in surrogate_keys:
        assert fetch_first_row(
            duck, f"SELECT min({key}), max({key}) - count(DISTINCT {key}) FROM result"
        ) == (1, 0)
    assert len(result["application_key"].unique()) == result.num_rows


def assert_inserts_have_new_keys(duck, key: str, table: str) -> None:
    is_new = f"{key} > (SELECT max({key}) FROM {table})"
    checks = f"count(DISTINCT {key}) = count(*), bool_and(({is_new}) = (merge_action = 'insert'))"
    assert fetch_first_row(
        duck, f"SELECT {checks}, count(DISTINCT merge_action) FROM result"
    ) == (True, True, 3)


def test_customer_merge_preserves_existing_keys(run, duck):
    run("merge_dim_customer")
    masked = duck.sql(
        "SELECT * REPLACE (if(merge_action = 'insert', NULL, customer_key) AS customer_key) FROM result"
    )
    assert_same_rows(
        masked.to_arrow_table(), run_reference_sql(duck, "merged_customers")
    )
    assert_inserts_have_new_keys(duck, "customer_key", "dim_customer")


def test_profile_merge_reuses_lowest_existing_key(run, duck):
    run("merge_snapshot_dimensions")
    assert_one_key_per_profile(duck)
    for name in ("credit_profile", "digital_risk"):
        is_valid_key = f"""if({name}_new,
            stored.{name}_key IS NULL AND result.{name}_key > (SELECT max({name}_key) FROM dim_{name}),
            stored.{name}_key = result.{name}_key)"""
        from_clause = f"result FULL JOIN ({load_duckdb_sql('fact_load')}) stored USING (application_id)"
        assert fetch_first_row(
            duck, f"SELECT count(*) FROM {from_clause} WHERE {is_valid_key} IS NOT TRUE"
        ) == (0,)
