"""Running totals that scale to high-cardinality ordering columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql import to_aliased_columns
from loanloom.operators.joins import with_size_stats

# Values fall into log-scale buckets 0.4% wide, down to _MIN_RESOLUTION. 64-bit integers need under 34,000 buckets.
_RANGES_PER_LOG_UNIT = 256
_MIN_RESOLUTION = 1e-9


def add_running_totals(
    df: DataFrame,
    order_col: str,
    total_cols: Mapping[str, str],
    *,
    within: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add inclusive running totals to a DataFrame with one row per ``within`` group and numeric ``order_col`` value.

    ``total_cols`` maps each output column to the column it sums; ``all_<output column>`` is also added,
    with the group total. Running totals are computed in parallel within narrow buckets of ``order_col``,
    so only one subtotal per bucket is sorted across a group.
    """
    direction = "DESC" if descending else "ASC"
    bucketed_df = with_size_stats(df).selectExpr(
        "*",
        f"bigint(signum({order_col}) * log1p(abs(double({order_col})) / {_MIN_RESOLUTION}) * {_RANGES_PER_LOG_UNIT}) AS _range",
    )
    bucket_keys = [*within, "_range"]
    group_window = f"PARTITION BY {', '.join(within)}" if within else ""
    preceding_buckets_window = f"{group_window} ORDER BY _range {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(
            *to_aliased_columns(
                {total: f"sum({column})" for total, column in total_cols.items()}
            )
        )
        .selectExpr(
            *(f"{key} AS _of_{key}" for key in bucket_keys),
            *(
                f"coalesce(sum({total}) OVER ({preceding_buckets_window}), 0) AS _carried_{total}"
                for total in total_cols
            ),
            *(
                f"sum({total}) OVER ({group_window}) AS all_{total}"
                for total in total_cols
            ),
        )
    )
    running_window = f"PARTITION BY {', '.join(bucket_keys)} ORDER BY {order_col} {direction} ROWS UNBOUNDED PRECEDING"
    return bucketed_df.join(
        offsets_df, expr(" AND ".join(f"{key} <=> _of_{key}" for key in bucket_keys))
    ).selectExpr(
        *df.columns,
        *(
            f"_carried_{total} + sum({column}) OVER ({running_window}) AS {total}"
            for total, column in total_cols.items()
        ),
        *(f"all_{total}" for total in total_cols),
    )
