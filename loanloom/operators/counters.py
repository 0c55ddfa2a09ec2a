"""Single-row summaries used by data quality gates and reconciliation checks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from loanloom.functions.arithmetic import sum_counts
from loanloom.functions.sql import to_aliased_columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Merge single-row summaries into one row without a join, taking the maximum of any shared column."""
    combined_df = union_by_name(summary_dfs)
    return combined_df.selectExpr(
        *(f"max({column}) AS {column}" for column in combined_df.columns)
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with each table's row count, using the mapping keys as column names."""
    return merge_summaries(
        *(df.selectExpr(f"count(*) AS {name}") for name, df in tables.items())
    )


def count_where(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return one row with the number of rows matching each named condition."""
    return df.selectExpr(
        *(f"count_if({condition}) AS {name}" for name, condition in conditions.items())
    )


def null_conditions(*columns: str) -> dict[str, str]:
    """Build conditions named ``null_<column>`` for counting null values."""
    return {f"null_{column}": f"{column} IS NULL" for column in columns}


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that appear more than once, with their number of ``occurrences``."""
    return (
        df.groupBy(*key_columns)
        .agg(*to_aliased_columns({"occurrences": "count(*)"}))
        .filter("occurrences > 1")
    )


def summarize_uniqueness(
    df: DataFrame, key_column: str, conditions: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row with ``row_count``, ``distinct_ids`` and ``duplicate_ids`` for a column that should be unique.

    Additional ``conditions`` are counted in the same pass to avoid recomputing an expensive view.
    """
    all_conditions = {"row_count": "true", **(conditions or {})}
    key_counts_df = df.groupBy(key_column).agg(
        *to_aliased_columns(
            {
                name: f"count_if({condition})"
                for name, condition in all_conditions.items()
            }
        )
    )
    return key_counts_df.selectExpr(
        f"count({key_column}) AS distinct_ids",
        f"count_if({key_column} IS NOT NULL AND row_count > 1) AS duplicate_ids",
        *(f"{sum_counts(name)} AS {name}" for name in all_conditions),
    )
