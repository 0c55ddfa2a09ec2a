"""Feature selection metrics for pre-decision fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.derived import ELIGIBLE_FOR_DEFAULT_MODEL
from loanloom.functions.sql import to_aliased_columns, quoted
from loanloom.operators.counters import union_by_name
from loanloom.operators.totals import add_running_totals
from loanloom.schema.fields import FIELDS_BY_NAME, PRE_DECISION_FIELDS
from loanloom.sources.scratch import materialize

NUMERIC_FIELDS = tuple(
    name for name in PRE_DECISION_FIELDS if FIELDS_BY_NAME[name].is_numeric
)

NUMERIC_BINS = 10

# Additive smoothing for each bin's defaulted and repaid loan counts, to avoid log(0).
_SMOOTHING_COUNT = "0.5D"


def compute_information_values(staging_df: DataFrame) -> DataFrame:
    """Compute the information value (IV) of each pre-decision field as a predictor of default.

    Numeric fields are binned into exact deciles without splitting ties. Other fields get one bin per
    distinct value. Nulls always get a separate bin.
    """
    stack_args = [
        (
            f"{quoted(name)}, double({name}), string(NULL)"
            if name in NUMERIC_FIELDS
            else f"{quoted(name)}, double(NULL), string({name})"
        )
        for name in PRE_DECISION_FIELDS
    ]
    counts_df = materialize(
        staging_df.filter(ELIGIBLE_FOR_DEFAULT_MODEL)
        .selectExpr(
            "default_90d",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, number, level)",
        )
        .groupBy("feature", "number", "level")
        .agg(
            *to_aliased_columns(
                {"loans": "count(*)", "defaults": "count_if(default_90d)"}
            )
        )
    )
    deciles_df = (
        add_running_totals(
            counts_df.filter("number IS NOT NULL"),
            "number",
            {"so_far": "loans"},
            within=["feature"],
        )
        .groupBy(
            "feature",
            expr(f"({NUMERIC_BINS} * (so_far - loans)) div all_so_far AS decile"),
        )
        .agg(*to_aliased_columns({"loans": "sum(loans)", "defaults": "sum(defaults)"}))
    )
    bins_df = union_by_name(
        [deciles_df, counts_df.filter("number IS NULL")]
    ).selectExpr(
        "feature",
        f"loans - defaults + {_SMOOTHING_COUNT} AS good",
        f"defaults + {_SMOOTHING_COUNT} AS bad",
    )
    # IV = sum((g - d) * ln(g / d)), where g and d are each bin's shares of good and defaulted loans. Both sum
    # to 1, so using raw counts inside the log gives the same result and avoids precomputing the totals.
    iv_expr = (
        "sum(good * ln(good / bad)) / sum(good) - sum(bad * ln(good / bad)) / sum(bad)"
    )
    return bins_df.groupBy("feature").agg(
        *to_aliased_columns(
            {"bins": "int(count(*))", "information_value": f"greatest({iv_expr}, 0)"}
        )
    )
