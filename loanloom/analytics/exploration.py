"""Column-level data profiling for loan applications."""

from pyspark.sql import DataFrame

from loanloom.functions.arithmetic import sum_counts
from loanloom.functions.sql import to_aliased_columns
from loanloom.operators.joins import with_size_stats
from loanloom.operators.totals import add_running_totals
from loanloom.schema.fields import FIELD_NAMES, FIELDS
from loanloom.sources.tables import literal_table

_QUARTILES = {"q1": 1, "median": 2, "q3": 3}


def profile_fields(staging_df: DataFrame) -> DataFrame:
    """Profile all 42 fields: null count, distinct count, mode and, for numeric fields, exact summary statistics.

    All statistics derive from value counts computed in a single pass. Quartiles use running totals over
    narrow value ranges, so no single task has to sort an entire column.
    """
    stack_args = ", ".join(
        f"'{field.name}', string({field.name}), double({field.name if field.is_numeric else 'NULL'})"
        for field in FIELDS
    )
    unpivoted_df = staging_df.selectExpr(
        f"stack({len(FIELDS)}, {stack_args}) AS (field_name, text, number)"
    )
    counts_df = with_size_stats(
        unpivoted_df.groupBy("field_name", "text", "number").agg(
            *to_aliased_columns({"n": "count(*)"})
        )
    )

    # Dates and booleans keep their sort order when cast to strings.
    common_aggs = {
        "null_rows": sum_counts("n", where="text IS NULL"),
        "distinct_values": "count(text)",
        "top_value": "min_by(text, struct(-n, number, text)) FILTER (WHERE text IS NOT NULL)",
        "top_rows": "max(n) FILTER (WHERE text IS NOT NULL)",
    }
    numeric_df = counts_df.filter("number IS NOT NULL").selectExpr(
        "field_name", "number", "n", "n * number AS subtotal"
    )
    cumulative_df = add_running_totals(
        numeric_df,
        "number",
        {"reached": "n", "total": "subtotal"},
        within=["field_name"],
    )
    numeric_aggs = {
        "minimum": "min(number)",
        **{
            name: f"min(number) FILTER (WHERE 4 * reached >= {k} * all_reached)"
            for name, k in _QUARTILES.items()
        },
        "maximum": "max(number)",
        "mean": "max(all_total / all_reached)",
        "stddev": "sqrt(sum(n * pow(number - all_total / all_reached, 2)) / sum(n))",
    }
    fields_df = literal_table(
        staging_df.sparkSession,
        {"field_name": "string"},
        [{"field_name": n} for n in FIELD_NAMES],
    )
    return (
        fields_df.join(
            counts_df.groupBy("field_name").agg(*to_aliased_columns(common_aggs)),
            "field_name",
            "left",
        )
        .join(
            cumulative_df.groupBy("field_name").agg(*to_aliased_columns(numeric_aggs)),
            "field_name",
            "left",
        )
        .fillna(0, ["null_rows", "distinct_values", "top_rows"])
    )
