"""Copy-on-write upserts and deletes for Parquet tables. Only files that may contain the affected keys are rewritten."""

from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from loanloom.operators.joins import lookup_join, prefilter_by_key_range
from loanloom.operators.sizes import is_small
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import StoredTable
from loanloom.sources.warehouse import Transaction


def detach_matching_files(
    transaction: Transaction, table_name: str, keys_df: DataFrame
) -> DataFrame:
    """Detach the files that may contain a key in ``keys_df`` from a table, and return all their rows.

    The caller must re-append any rows to retain. A small table is detached in full, so it stays in one directory.
    """
    table = transaction.stored(table_name)
    df = transaction[table_name]
    detached_paths, retained_paths = table.paths, []
    if not is_small(df) and table.paths:
        candidates_df = prefilter_by_key_range(
            df.select("_metadata.file_name", *keys_df.columns), keys_df, keys_df.columns
        )
        file_names = {
            unquote(row.file_name)
            for row in candidates_df.select("file_name").distinct().collect()
        }
        detached_paths, retained_paths = table.divide(transaction.spark, file_names)
    transaction.tables[table_name] = StoredTable(table.columns, retained_paths)
    return StoredTable(table.columns, detached_paths).read(transaction.spark)


def upsert_rows(
    transaction: Transaction,
    table_name: str,
    df: DataFrame,
    key_cols: Sequence[str],
    notes: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``df``, which must be unique on ``key_cols``. Return its rows as stored, including ``notes`` columns."""
    if table_name not in transaction:
        return transaction.append(table_name, df, notes)
    df = materialize(df)
    unchanged_df = lookup_join(
        detach_matching_files(transaction, table_name, df.select(*key_cols)),
        df.select(*key_cols),
        key_cols,
        "left_anti",
        nulls_match=True,
    )
    merged_df = unchanged_df.unionByName(
        df.selectExpr("*", "true AS is_upserted"), allowMissingColumns=True
    )
    merged_df = merged_df.coalesce(1) if is_small(merged_df) else merged_df
    return (
        transaction.append(table_name, merged_df, [*notes, "is_upserted"])
        .filter("is_upserted")
        .select(df.columns)
    )


def delete_rows(transaction: Transaction, table_name: str, keys_df: DataFrame) -> None:
    """Delete the rows that match a key in ``keys_df``. The keys must be distinct."""
    transaction.append(
        table_name,
        lookup_join(
            detach_matching_files(transaction, table_name, keys_df),
            keys_df,
            keys_df.columns,
            "left_anti",
            nulls_match=True,
        ),
    )


def upsert_aggregates(
    transaction: Transaction,
    table_name: str,
    df: DataFrame,
    key_col: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``df`` into a table of running aggregates. ``combine`` reduces input or aggregated rows to one per key.

    Output files are range-partitioned by ``key_col``, so updating a few keys rewrites only a few files.
    """
    state_df = combine(df)
    if table_name in transaction:
        state_df = state_df.unionByName(
            detach_matching_files(transaction, table_name, df.select(key_col))
        )
    transaction.append(table_name, combine(state_df.repartitionByRange(key_col)))


def with_last_append_metadata(
    transaction: Transaction, table_name: str, notes: Mapping[str, str]
) -> DataFrame:
    """Read a table with its last append's metadata columns (``notes``, name to type), which are null in older rows."""
    table = transaction.stored(table_name)
    previous_df = StoredTable(table.columns, table.paths[:-1]).read(transaction.spark)
    last_append_df = StoredTable(table.columns | dict(notes), table.paths[-1:]).read(
        transaction.spark
    )
    return last_append_df.unionByName(previous_df, allowMissingColumns=True)
