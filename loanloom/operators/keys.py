"""Sequential surrogate key generation without a single-partition sort.

Rows are materialized once with their partition ID and their position in that partition. Per-partition row
counts then give each partition's starting offset. Because positions are read back from files, losing an
executor can't cause skipped or duplicate keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from loanloom.functions.sql import to_aliased_columns
from loanloom.operators.sizes import is_small
from loanloom.sources.scratch import materialize

# monotonically_increasing_id() stores the partition ID above its lowest 33 bits.
_PARTITION_ID_EXPR = "int(shiftright(_position, 33))"


def add_sequential_ids(
    df: DataFrame, id_col: str, *, order_by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Prepend ``id_col`` with sequential IDs from ``start``, ordered by ``order_by`` if given."""
    return assign_ids_from_positions(
        materialize_positions(df.orderBy(*order_by) if order_by else df), id_col, start
    )


def materialize_positions(
    df: DataFrame, *group_cols: str, large_rows: bool = False
) -> DataFrame:
    """Materialize ``df`` with a ``_position`` column. Each ``group_cols`` group can be numbered independently."""
    sorted_df = df.sortWithinPartitions(*group_cols) if group_cols else df
    positioned_df = sorted_df.withColumn("_position", monotonically_increasing_id())
    return materialize(positioned_df, *group_cols, large_rows=large_rows)


def materialize_positions_by_flag(df: DataFrame, flag_col: str) -> DataFrame:
    """Materialize positions separately for each value of a non-null boolean column, without sorting.

    Each ``monotonically_increasing_id()`` call has its own counter, which advances only when it is evaluated.
    """
    id_expr = "monotonically_increasing_id()"
    return materialize(
        df.selectExpr("*", f"IF({flag_col}, {id_expr}, {id_expr}) AS _position")
    )


def assign_ids_from_positions(
    positioned_df: DataFrame, id_col: str, start: int = 1
) -> DataFrame:
    """Assign sequential IDs from ``start`` to the output of ``materialize_positions``, or one complete group of it."""
    partition_stats_df = positioned_df.groupBy(
        expr(f"{_PARTITION_ID_EXPR} AS _task")
    ).agg(*to_aliased_columns({"first": "min(_position)", "size": "count(*)"}))
    # The window stays small: it has one row per partition, not per key.
    preceding_count_expr = (
        "sum(size) OVER (PARTITION BY size > 0 ORDER BY _task) - size"
    )
    offsets_df = partition_stats_df.selectExpr(
        "_task", f"{start}L + {preceding_count_expr} - first AS _shift"
    )
    joined_df = positioned_df.join(
        offsets_df if is_small(positioned_df) else materialize(offsets_df),
        expr(f"{_PARTITION_ID_EXPR} = _task"),
        "left",
    )
    return joined_df.selectExpr(
        f"_position + _shift AS {id_col}", "* EXCEPT (_position, _task, _shift)"
    )


def find_contiguous_ranges(
    df: DataFrame, key_col: str, most: int
) -> list[tuple[int, int]] | None:
    """Return the inclusive contiguous ranges of a unique integer key, or None if there are more than ``most``.

    Keys are aggregated into blocks, and only the few blocks with gaps are inspected key by key.
    """
    block = expr(f"shiftright({key_col}, 16)")
    agg_exprs = {
        "low": f"min({key_col})",
        "high": f"max({key_col})",
        "has_gap": f"max({key_col}) - min({key_col}) >= count(*)",
    }
    blocks_df = df.groupBy(block.alias("block")).agg(*to_aliased_columns(agg_exprs))
    blocks_with_gaps = [row.block for row in blocks_df.filter("has_gap").take(most)]
    if len(blocks_with_gaps) == most:
        return None
    intervals_df = (
        blocks_df.filter("NOT has_gap")
        .select("low", "high")
        .union(df.filter(block.isin(blocks_with_gaps)).select(key_col, key_col))
    )
    # A boundary shared by two adjacent intervals occurs twice.
    boundary_counts_df = (
        intervals_df.selectExpr("explode(array(low + 0BD, high + 1BD)) AS edge")
        .groupBy("edge")
        .count()
    )
    boundaries = sorted(
        int(row.edge)
        for row in boundary_counts_df.filter("count = 1").take(2 * most + 1)
    )
    return (
        None
        if len(boundaries) > 2 * most
        else [(start, end - 1) for start, end in zip(boundaries[::2], boundaries[1::2])]
    )
