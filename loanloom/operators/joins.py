"""Joins that handle key skew and avoid shuffles when one side is small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from loanloom.functions.sql import any_of
from loanloom.operators.frequent import frequent_values
from loanloom.operators.keys import find_contiguous_ranges
from loanloom.operators.sizes import is_small, get_shuffle_partitions, will_be_broadcast
from loanloom.sources.scratch import materialize

# A key is hot if its rows alone would fill a shuffle partition. Clamping that fraction to these bounds keeps
# the list of hot keys short on a large cluster and meaningful on a small one.
_MIN_HOT_KEY_FRACTION = 0.001
_MAX_HOT_KEY_FRACTION = 0.02

_MIN_SALTS = 64
_MAX_KEY_RANGES = 32


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    spread_by: str = "spark_partition_id()",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has at most one row per join key.

    No broadcast hint is used: Spark broadcasts the table if its size allows. If only ``df`` is small, the
    table is prefiltered to its join keys. If both are large, a frequency sketch of the key columns detects
    hot keys, including null. Their rows are salted across all partitions and the matching lookup rows are
    replicated for each salt; all other keys are joined as usual.

    ``how`` is left, inner, left_semi or left_anti. ``spread_by`` is a deterministic salting expression that
    varies among the rows of one key; the default also distributes exact duplicates. ``source`` is the
    upstream DataFrame that supplies the keys of ``df``, used to inspect them without recomputing earlier joins.
    """
    return lookup_join_all(
        df,
        [(table, on)],
        how,
        nulls_match=nulls_match,
        spread_by=spread_by,
        source=source,
    )


def lookup_join_all(
    df: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    *,
    nulls_match: bool = False,
    spread_by: str = "spark_partition_id()",
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` to each (table, join keys) pair in order, detecting all hot keys in a single pass."""
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    source = df if source is None else source
    if is_small(source):
        for table, on in tables:
            df = _join(df, prefilter_by_keys(table, source, on), on, how, nulls_match)
        return df

    shuffle_join_keys = [on for table, on in tables if not will_be_broadcast(table)]
    hot_hashes = _hot_key_hashes(source, shuffle_join_keys) if shuffle_join_keys else []
    for table, on in tables:
        if hot_hashes and on in shuffle_join_keys:
            df = _join(
                *_salt_hot_keys(df, table, on, hot_hashes, spread_by),
                [*on, "_salt"],
                how,
                nulls_match,
            ).drop("_salt")
        else:
            df = _join(df, table, on, how, nulls_match)
    return df


def filter_existing_keys(
    df: DataFrame, table: DataFrame, key: str, spread_by: str, source: DataFrame
) -> DataFrame:
    """Return the rows whose integer ``key`` exists in ``table``, where it must be unique.

    Surrogate keys usually have few or no gaps. If so, and the table is too large to broadcast, a range filter
    replaces the semi join and avoids a shuffle. See ``lookup_join`` for the other parameters.
    """
    keys_df = table.select(key)
    if not will_be_broadcast(keys_df) and (
        key_ranges := find_contiguous_ranges(keys_df, key, _MAX_KEY_RANGES)
    ):
        return df.filter(
            any_of(f"{key} BETWEEN {first}L AND {last}L" for first, last in key_ranges)
        )
    return lookup_join(
        df, keys_df, [key], "left_semi", spread_by=spread_by, source=source
    )


def join_one_to_one(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join like ``lookup_join`` but without skew handling, for a ``df`` that is also unique on the join key."""
    return _join(df, prefilter_by_keys(table, df, on), on, how, nulls_match)


def prefilter_by_keys(table: DataFrame, df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter a large ``table`` to the join keys of a small ``df``; otherwise return it unchanged.

    The filter is applied during the scan, so the large table never has to be shuffled.
    """
    if is_small(table) or not is_small(df):
        return table
    return _join(table, df.select(*on), on, "left_semi", nulls_match=True)


def prefilter_by_key_range(
    table: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply ``prefilter_by_keys``, also skipping files outside the min/max range of the first join key in ``df``."""
    if is_small(table):
        return table
    key = col(on[0])
    key_stats_df = df.agg(
        F.min(key).cast("string"), F.max(key).cast("string"), bool_or(key.isNull())
    )
    min_key, max_key, has_null = key_stats_df.first()
    in_range = key.between(
        *(lit(bound).cast(table.schema[on[0]].dataType) for bound in (min_key, max_key))
    )
    return prefilter_by_keys(
        table.filter(in_range | key.isNull() if has_null else in_range), df, on
    )


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless its input is already small.

    Use this for results that are usually far smaller than their input. Spark would otherwise estimate the
    size from that input and shuffle the other side of a join before runtime statistics are available.
    """
    return df if is_small(df) else materialize(df)


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def _hot_key_hashes(df: DataFrame, join_keys: Sequence[Sequence[str]]) -> list[int]:
    """Return the hashes of the hot values across all join keys as a single list.

    A value that is hot for one join key is also salted for the others, which is harmless.
    """
    threshold = min(
        max(1 / get_shuffle_partitions(df), _MIN_HOT_KEY_FRACTION),
        _MAX_HOT_KEY_FRACTION,
    ) / len(join_keys)
    hashes_expr = f"explode(array({', '.join(map(_key_hash, join_keys))}))"
    return sorted(
        row.value
        for row in frequent_values(df, hashes_expr, threshold, threshold / 2).collect()
    )


def _salt_hot_keys(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot_hashes: Sequence[int],
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    num_salts = max(get_shuffle_partitions(df), _MIN_SALTS)
    is_hot = (
        f"{_key_hash(on)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    )
    salted_df = df.selectExpr(
        "*", f"IF({is_hot}, pmod(hash({spread_by}), {num_salts}), 0) AS _salt"
    )
    return salted_df, table.selectExpr(
        "*", f"explode(IF({is_hot}, sequence(0, {num_salts - 1}), array(0))) AS _salt"
    )


def _join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    df_types = dict(df.dtypes)
    table_types = dict(table.dtypes)
    if any(df_types[column] != table_types[column] for column in on):
        raise TypeError(
            f"{list(on)} must have the same types on both sides, or their hashes would differ"
        )
    aliases = {column: f"_table_{column}" for column in on}
    conditions = [
        f"{column} {'<=>' if nulls_match else '='} {alias}"
        for column, alias in aliases.items()
    ]
    if len(on) > 2:
        if nulls_match:
            # Spark expands each null-safe equality into two join keys. Combined, they only verify a hash match.
            conditions = [f"least({', '.join(conditions)})"]
        # With a hash as the leading join key, the sort rarely has to compare the remaining columns.
        conditions.insert(0, f"{_key_hash(on)} = {_key_hash(list(aliases.values()))}")
    return df.join(
        table.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())
