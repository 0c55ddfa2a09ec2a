"""Range predicates that check whether a key exists in a large table without a join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql import any_of, to_aliased_columns
from loanloom.operators.sizes import is_small

_MAX_RANGES = 32


def build_key_range_predicate(df: DataFrame, key_col: str) -> str | None:
    """Build a SQL predicate that matches exactly the integer ``key_col`` values in ``df`` and is false for null.

    Returns None if a join is preferable or required: the table is small, has duplicate keys, or has many gaps.
    The keys are scanned once and packed into 64-bit bitmaps, from which the contiguous ranges are derived.
    """
    if is_small(df):
        return None
    agg_exprs = {
        "bits": f"bit_or(shiftleft(1L, int({key_col} & 63)))",
        "size": "count(*)",
    }
    blocks_df = (
        df.filter(f"{key_col} IS NOT NULL")
        .groupBy(expr(f"shiftright({key_col}, 6) AS block"))
        .agg(*to_aliased_columns(agg_exprs))
    )
    transitions_expr = "filter(sequence(0, 64), n -> IF(n < 64, getbit(bits, n), 0) != IF(n > 0, getbit(bits, n - 1), 0))"
    # A duplicate key yields a null boundary. A range that continues into the next block yields the same boundary twice.
    offsets_expr = f"CASE WHEN size > bit_count(bits) THEN array(NULL) WHEN bits = -1 THEN array(0, 64) ELSE {transitions_expr} END"
    candidates_df = blocks_df.selectExpr(
        "block", f"explode({offsets_expr}) AS place"
    ).selectExpr("block * 64BD + place AS edge")
    boundaries_df = (
        candidates_df.groupBy("edge")
        .count()
        .filter("count = 1 OR edge IS NULL")
        .orderBy("edge")
    )
    boundaries = [row.edge for row in boundaries_df.take(2 * _MAX_RANGES + 1)]
    if not boundaries or None in boundaries or len(boundaries) > 2 * _MAX_RANGES:
        return None
    range_predicate = any_of(
        f"{key_col} BETWEEN {start}L AND {end - 1}L"
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return f"({key_col} IS NOT NULL AND {range_predicate})"
