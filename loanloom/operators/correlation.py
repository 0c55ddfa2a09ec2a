"""Single-pass correlations across many columns, with pairwise deletion of missing values."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.sql import to_aliased_columns
from loanloom.operators.counters import union_by_name
from loanloom.sources.tables import literal_table

_MOMENTS = (
    "n",
    "products",
    *(f"{name}_{side}" for name in ("mean", "squares", "low", "high") for side in "ab"),
)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each column pair, over the rows where both have a value.

    The result is null if either column is constant on those rows. Spark ML's correlation matrix can't skip
    nulls pairwise, and calling ``corr`` for each pair would require hundreds of aggregates.
    """
    sorted_columns = sorted(columns)
    pairs_df = literal_table(
        df.sparkSession,
        {"pair": "bigint", "feature_a": "string", "feature_b": "string"},
        [
            {"pair": pair_id, "feature_a": a, "feature_b": b}
            for pair_id, (a, b) in enumerate(combinations(sorted_columns, 2))
        ],
    )
    # Each partition's sums are centred on its own means, so correct for their offset from the global means.
    pair_window = "OVER (PARTITION BY pair)"
    shift_exprs = (
        f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window} AS shift_{side}"
        for side in "ab"
    )
    moments_df = (
        _compute_partition_moments(df, sorted_columns)
        .filter("n > 0")
        .selectExpr("*", *shift_exprs)
    )

    sum_squares_product = " * ".join(
        f"sum(squares_{side} + n * shift_{side} * shift_{side})" for side in "ab"
    )
    coefficient = f"try_divide(sum(products + n * shift_a * shift_b), sqrt({sum_squares_product}))"
    both_non_constant = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    aggregations = {
        "feature_a": "max(feature_a)",
        "feature_b": "max(feature_b)",
        "pair_rows": "bigint(coalesce(sum(n), 0))",
        "correlation": f"IF({both_non_constant}, {coefficient} / greatest(abs({coefficient}), 1), NULL)",
    }
    return (
        union_by_name([pairs_df, moments_df])
        .groupBy("pair")
        .agg(*to_aliased_columns(aggregations))
        .drop("pair")
    )


def _compute_partition_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of moments per partition and column pair, reducing Arrow batches with matrix products."""
    num_columns = len(columns)
    indices_a, indices_b = np.triu_indices(num_columns, k=1)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In each matrix, entry [i, j] describes column i on the rows where column j also has a value.
        counts, sums, sum_squares, sum_products = np.zeros(
            (4, num_columns, num_columns)
        )
        min_values = np.full((num_columns, num_columns), np.inf)
        max_values = np.full((num_columns, num_columns), -np.inf)
        centre = np.full((num_columns, 1), np.nan)
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            valid_mask = ~np.isnan(values)
            for j, has_value in enumerate(valid_mask):
                paired_values = values[:, has_value]
                min_values[:, j] = np.fmin(
                    min_values[:, j],
                    np.fmin.reduce(paired_values, axis=1, initial=np.inf),
                )
                max_values[:, j] = np.fmax(
                    max_values[:, j],
                    np.fmax.reduce(paired_values, axis=1, initial=-np.inf),
                )
                # Centre on the first available batch median to avoid precision loss when squaring large values.
                if np.isnan(centre[j, 0]) and has_value.any():
                    centre[j] = np.median(paired_values[j])
            offsets = np.where(valid_mask, values - centre, 0.0)
            weights = valid_mask.T.astype(float)
            counts += valid_mask @ weights
            sums += offsets @ weights
            sum_squares += offsets**2 @ weights
            sum_products += offsets @ offsets.T

        mean_offsets = sums / np.maximum(counts, 1)
        moments = {
            "n": counts[indices_a, indices_b],
            "products": (sum_products - mean_offsets * sums.T)[indices_a, indices_b],
        }
        column_stats = {
            "mean": centre + mean_offsets,
            "squares": sum_squares - mean_offsets * sums,
            "low": min_values,
            "high": max_values,
        }
        for name, matrix in column_stats.items():
            moments |= {
                f"{name}_a": matrix[indices_a, indices_b],
                f"{name}_b": matrix[indices_b, indices_a],
            }
        yield pa.record_batch({"pair": np.arange(len(indices_a)), **moments})

    schema = ", ".join(["pair bigint", *(f"{name} double" for name in _MOMENTS)])
    return df.select(
        to_aliased_columns({name: f"double({name})" for name in columns})
    ).mapInArrow(reduce_batches, schema)
