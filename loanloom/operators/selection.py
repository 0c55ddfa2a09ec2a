"""Filtering of wide rows by sequential IDs selected from a narrow projection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.operators.joins import with_size_stats


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows by whether their unique integer ``key_col`` is in ``keys_df``.

    The selected keys are packed into 64-bit bitmaps. With sequential IDs, Spark can then broadcast tens of
    millions of keys and avoid shuffling ``df``. Beyond that it shuffles, with at most 64 rows per join key.
    """
    block_expr = f"shiftright({key_col}, 6)"
    bit_expr = f"int({key_col} & 63)"
    bitmaps_df = keys_df.groupBy(expr(f"{block_expr} AS _block")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_expr})) AS _bits")
    )
    joined_df = df.join(
        with_size_stats(bitmaps_df), expr(f"{block_expr} = _block"), "left"
    )
    is_matched = expr(f"getbit(nvl(_bits, 0), {bit_expr}) <=> 1")
    return joined_df.filter(is_matched).select(df.columns), joined_df.filter(
        ~is_matched
    ).select(df.columns)
