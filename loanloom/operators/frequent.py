"""Approximate frequent item (heavy hitter) detection in a single pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from loanloom.functions.sql import double_literal, to_aliased_columns

# Per-partition sketches are first merged into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256

# The count error of a frequent-items sketch with k counters is at most this factor times (rows / k).
_SKETCH_ERROR_FACTOR = 3.5


def frequent_values(
    df: DataFrame, value_expr: str, share: float, error: float
) -> DataFrame:
    """Find the non-null values of ``value_expr`` whose estimated share of non-null rows is at least ``share``.

    Returns ``value``, ``rows_estimate`` (accurate to within ``error * total_rows``) and the exact
    ``total_rows``. The result has at most ``1 / (share - error)`` rows.
    """
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / error)
    top_k = math.ceil(1 / (share - error))
    values_df = df.selectExpr(f"{value_expr} AS value").filter("value IS NOT NULL")
    sketches_df = (
        values_df.withColumn(
            "merge_group", expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS})")
        )
        .groupBy("merge_group")
        .agg(
            *to_aliased_columns(
                {
                    "sketch": f"approx_top_k_accumulate(value, {num_counters})",
                    "seen": "count(*)",
                }
            )
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        *to_aliased_columns(
            {
                "sketch": f"approx_top_k_combine(sketch, {num_counters})",
                "total_rows": "sum(seen)",
            }
        )
    )
    return merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, rows_estimate)",
        "total_rows",
    ).filter(f"rows_estimate >= {double_literal(share)} * total_rows")
