"""The 49 quality rules that a raw application must pass to be staged."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.parsing import (
    are_plain_numbers,
    clean_text,
    is_blank,
    parse_field,
)
from loanloom.functions.sql import (
    concat_matching_labels,
    any_of,
    without_whole_stage_codegen,
    to_aliased_columns,
    quoted,
    struct_of,
)
from loanloom.operators.counters import find_duplicate_keys
from loanloom.operators.joins import lookup_join, with_size_stats
from loanloom.operators.sizes import repartition_small_input
from loanloom.schema.fields import (
    FIELDS_BY_NAME,
    FIELDS,
    OUTCOMES,
    Field,
    fields_between,
)

REASON_SEPARATOR = "; "

# Flag column: true if all numeric fields of a raw row can be cast without format validation.
IS_PLAIN = "_is_plain"

# Rejection code for a row that passes every rule but exceeds a staging column's length or precision.
DOES_NOT_FIT = "does_not_fit"

# Cross-field rules, keyed by the field whose rule precedes them in reporting order. Nulls never trigger them.
_CROSS_FIELD_RULES = {
    "previous_defaults": {
        "defaults_greater_than_previous_loans": "previous_defaults > previous_loans"
    },
    "approved_amount": {
        "approved_amount_greater_than_requested": "approved_amount > requested_amount",
        "approved_application_without_amount": "approved AND approved_amount <= 0",
        "rejected_application_with_approved_amount": "NOT approved AND approved_amount != 0",
    },
}

# Preserve null fields and microsecond precision when serializing a raw row to JSON.
_JSON_OPTIONS = """map('ignoreNullFields', 'false', 'timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""


def is_disallowed(field: Field) -> str:
    """Return a SQL predicate that is true if the field is non-null and outside its allowed values."""
    return f"NOT ({field.name} {field.allowed})" if field.allowed else "false"


def is_too_long(field: Field) -> str:
    return f"length({field.name}) > {field.max_length}"


def is_too_large(field: Field) -> str:
    """Return a SQL predicate that is true if a decimal overflows its stored type after rounding."""
    precision, scale = field.digits
    return f"abs({field.name}) >= {'9' * (precision - scale)}.{'9' * scale}5"


def quality_rules(allow_pending_outcomes: bool = False) -> dict[str, str]:
    """Map each rule code to its failure condition, in reporting order."""
    rules = {
        "missing_application_id": "application_id IS NULL",
        "duplicate_application_id": "id_is_repeated",
        "missing_customer_id": "customer_id IS NULL",
        "missing_source_file": "landed.source_file IS NULL",
        "missing_raw_ingested_at": "landed.ingested_at IS NULL",
    }
    for name in fields_between("application_date", "fraud_confirmed"):
        if allow_pending_outcomes and name in OUTCOMES:
            rules[f"invalid_{name}"] = (
                f"{name} IS NULL AND NOT {is_blank(f'landed.{name}')}"
            )
        else:
            rules[f"invalid_{name}"] = (
                f"{name} IS NULL OR {is_disallowed(FIELDS_BY_NAME[name])}"
            )
        rules |= _CROSS_FIELD_RULES.get(name, {})
    return rules


def convert_fields(
    raw_df: DataFrame, conversions: Mapping[str, str], *passthrough_exprs: str
) -> DataFrame:
    """Apply ``conversions`` to raw rows in a single wide projection. They may reference the ``IS_PLAIN`` column."""
    conversions = {
        **conversions,
        "application_date": without_whole_stage_codegen(
            conversions["application_date"]
        ),
    }
    return _flag_plain(raw_df).select(
        *to_aliased_columns(conversions), *map(expr, passthrough_exprs)
    )


def _flag_plain(raw_df: DataFrame) -> DataFrame:
    is_plain = are_plain_numbers(field.name for field in FIELDS if field.is_numeric)
    return raw_df.selectExpr("*", f"{is_plain} AS {IS_PLAIN}")


def cast_fields(raw_df: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Clean and cast the 42 fields without rounding decimals, then append ``passthrough_exprs``."""
    return convert_fields(
        raw_df,
        {field.name: parse_field(field, IS_PLAIN) for field in FIELDS},
        *passthrough_exprs,
    )


def flag_duplicate_ids(
    raw_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``id_is_repeated``, true for every row whose trimmed id is duplicated within its ``group_columns`` group.

    Ids are counted with an aggregation and joined back to avoid skew. A window would send all rows with a
    placeholder id, and all blank ids, to a single task.
    """
    trimmed_id = f"{clean_text('application_id')} AS trimmed_id"
    join_keys = ["trimmed_id", *group_columns]
    duplicates_df = with_size_stats(
        find_duplicate_keys(
            raw_df.selectExpr(trimmed_id, *group_columns).filter(
                "trimmed_id IS NOT NULL"
            ),
            join_keys,
        )
    )
    return lookup_join(
        repartition_small_input(raw_df).selectExpr("*", trimmed_id),
        duplicates_df,
        join_keys,
        nulls_match=True,
    ).selectExpr(*raw_df.columns, "occurrences IS NOT NULL AS id_is_repeated")


def check_rows(
    raw_df: DataFrame, per_batch: bool = False, as_stored: bool = False
) -> DataFrame:
    """Cast every raw row and validate it against all quality rules.

    ``rejection_reason`` lists the failed rule codes and is empty for valid rows. The original input
    row is kept as ``landed``. With ``per_batch``, used in incremental loads, duplicate ids are detected
    only within each batch, and outcomes may be blank.

    With ``as_stored``, fields are cast to their stored types and followed by the other columns of ``raw_df``. Instead
    of ``landed``, ``raw_record`` holds the input as JSON, for rejected rows only. This runs as a single projection in
    which Spark reuses the conversions, so neither the raw strings nor the unrounded decimals are copied between steps.

    Write or aggregate the result before filtering on ``rejection_reason``: predicate pushdown moves the filter
    below the casts and evaluates them all again.
    """
    flagged_df = flag_duplicate_ids(raw_df, ["batch_id"] if per_batch else [])
    overflows = [
        is_too_long(FIELDS_BY_NAME["application_id"]),
        is_too_long(FIELDS_BY_NAME["customer_id"]),
    ]
    overflows += [is_too_large(field) for field in FIELDS if field.kind == "decimal"]
    rules = quality_rules(allow_pending_outcomes=per_batch) | {
        DOES_NOT_FIT: any_of(overflows)
    }
    # Report DOES_NOT_FIT only when the row fails no other rule.
    overflow_suffix = without_whole_stage_codegen(
        quoted(REASON_SEPARATOR + DOES_NOT_FIT)
    )
    reason_expr = concat_matching_labels(rules, REASON_SEPARATOR)
    if not as_stored:
        typed_df = cast_fields(
            flagged_df, "id_is_repeated", f"{struct_of(raw_df.columns)} AS landed"
        )
        return typed_df.selectExpr(
            "*", f"replace({reason_expr}, {overflow_suffix}) AS rejection_reason"
        )

    columns = {name: name for name in raw_df.columns}
    columns |= {
        field.name: f"try_cast({parse_field(field, IS_PLAIN)} AS {field.stored_type})"
        for field in FIELDS
    }
    columns["raw_record"] = (
        f"IF({_rewrite_for_raw_row(reason_expr)} = '', NULL, to_json({struct_of(raw_df.columns)}, {_JSON_OPTIONS}))"
    )
    columns["rejection_reason"] = (
        f"replace({_rewrite_for_raw_row(reason_expr)}, {overflow_suffix})"
    )
    return _flag_plain(flagged_df).select(to_aliased_columns(columns))


def _rewrite_for_raw_row(expression: str) -> str:
    """Rewrite an expression over the typed fields and ``landed`` to reference the raw columns directly."""

    def resolve_token(match: re.Match) -> str:
        return (
            f"({parse_field(FIELDS_BY_NAME[match[0]], IS_PLAIN)})"
            if match[0] in FIELDS_BY_NAME
            else match[0].removeprefix("landed.")
        )

    # Expand BETWEEN into comparisons, or Spark would convert its operand again in a separate projection.
    expanded_expr = re.sub(
        r"(\w+) BETWEEN (\S+) AND ", r"\1 >= \2 AND \1 <= ", expression
    )
    return re.sub(r"'[^']*'|[\w.]+", resolve_token, expanded_expr)
