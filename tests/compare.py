"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from loanloom.schema.tables import COLUMNS


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for name in COLUMNS:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns (names, order and types) and rows match, ignoring row order and floating-point error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            is_close = {type(left), type(right)} == {float} and math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-12
            )
            assert (
                left == right or is_close
            ), f"{name}: not {right!r} in {actual.slice(row_index, 1).to_pylist()}"
