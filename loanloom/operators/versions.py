"""Deduplication and ordering of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loanloom.functions.sql import struct_of


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols`` with nulls lowest.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key, however many
    rows that key has.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    latest_expr = expr(
        f"max_by({struct_of(value_cols)}, {struct_of(order_cols)}) AS _latest"
    )
    return df.groupBy(*key_cols).agg(latest_expr).selectExpr(*key_cols, "_latest.*")


def get_previous_timestamps(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Return each key's distinct timestamps except the first, with the preceding one as ``previous_time``.

    Nulls sort first. Timestamps are sorted within one-minute buckets, which are then linked by their min
    and max timestamps, so no single task sorts all the timestamps of a hot key.
    """
    minute_expr = (
        f"timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time_col})"
    )
    timestamps_df = df.selectExpr(
        key_col, time_col, f"{minute_expr} AS _minute"
    ).distinct()
    within_minutes_df = timestamps_df.selectExpr(
        key_col,
        time_col,
        f"lag(array({time_col})) OVER (PARTITION BY {key_col}, _minute ORDER BY {time_col}) AS _before",
    )
    minute_bounds_df = timestamps_df.groupBy(key_col, "_minute").agg(
        F.min(time_col).alias(time_col), F.max(time_col).alias("_last")
    )
    across_minutes_df = minute_bounds_df.selectExpr(
        key_col,
        time_col,
        f"lag(array(_last)) OVER (PARTITION BY {key_col} ORDER BY _minute) AS _before",
    )
    # The single-element array distinguishes "no previous row" from "the previous timestamp is null".
    return within_minutes_df.union(across_minutes_df).selectExpr(
        key_col, time_col, "explode(_before) AS previous_time"
    )
