"""Raw data profiling and rejection analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, split

from loanloom.errors import GateError
from loanloom.functions.arithmetic import sum_counts, percent
from loanloom.functions.hashing import content_hash
from loanloom.functions.parsing import clean_text, is_blank, parse_field
from loanloom.functions.sql import to_aliased_columns, quoted
from loanloom.operators.counters import (
    count_where,
    find_duplicate_keys,
    merge_summaries,
    union_by_name,
)
from loanloom.operators.joins import lookup_join, with_size_stats
from loanloom.operators.sizes import repartition_small_input
from loanloom.quality.rules import (
    IS_PLAIN,
    REASON_SEPARATOR,
    check_rows,
    convert_fields,
    is_too_large,
    is_too_long,
    quality_rules,
    cast_fields,
)
from loanloom.schema.fields import FIELDS, fields_between
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import literal_table

REQUIRED_IN_STAGING = (
    "application_id",
    "customer_id",
    "application_date",
    "source_file",
    "raw_ingested_at",
)


def profile_raw(raw_df: DataFrame) -> DataFrame:
    """Summarize the raw table's size and time range in one row. The gate requires a non-empty table with unique ids."""
    stats_df = raw_df.selectExpr(
        "count(*) AS raw_rows",
        "min(application_date) AS min_application_date",
        "max(application_date) AS max_application_date",
        "min(ingested_at) AS first_ingested_at",
        "max(ingested_at) AS last_ingested_at",
    )
    # Count distinct ids separately to keep the other aggregates out of that shuffle.
    id_count_df = raw_df.selectExpr(
        "count(DISTINCT application_id) AS distinct_applications"
    )
    return merge_summaries(id_count_df, stats_df).selectExpr(
        "raw_rows",
        "* EXCEPT (raw_rows)",
        "raw_rows > 0 AND raw_rows = distinct_applications AS gate_passed",
    )


def profile_conversions(raw_df: DataFrame) -> DataFrame:
    """Count blank, converted and malformed values per non-string field, and report the most frequent malformed value."""
    fields = [field for field in FIELDS if field.kind != "string"]
    # Only failures are unpivoted: an empty string marks a blank value, and any other text is a malformed value.
    failure_exprs = {}
    for field in fields:
        malformed_text = (
            f"IF({parse_field(field, IS_PLAIN)} IS NULL, {field.name}, NULL)"
        )
        failure_exprs[field.name] = f"IF({is_blank(field.name)}, '', {malformed_text})"
    value_counts_df = (
        convert_fields(repartition_small_input(raw_df), failure_exprs)
        .selectExpr(
            f"posexplode(array({', '.join(failure_exprs)})) AS (position, text)"
        )
        .filter("text IS NOT NULL")
        .groupBy("position", "text")
        .agg(count("*").alias("n"))
    )
    fields_df = literal_table(
        raw_df.sparkSession,
        {"position": "int", "field_name": "string", "target_type": "string"},
        [
            {"position": n, "field_name": f.name, "target_type": f.kind}
            for n, f in enumerate(fields)
        ],
    )
    aggregates = {
        "field_name": "max(field_name)",
        "target_type": "max(target_type)",
        "blank_rows": sum_counts("n", where="text = ''"),
        "malformed_rows": sum_counts("n", where="text != ''"),
        "top_malformed_value": "min_by(text, struct(-n, text)) FILTER (WHERE text != '')",
    }
    converted_count = raw_df.select(count("*")).scalar() - expr(
        "blank_rows + malformed_rows"
    )
    return (
        union_by_name([fields_df, value_counts_df])
        .groupBy("position")
        .agg(*to_aliased_columns(aggregates))
        .withColumn("converted_rows", converted_count)
        .select(
            "field_name",
            "target_type",
            "blank_rows",
            "converted_rows",
            "malformed_rows",
            "top_malformed_value",
        )
    )


def count_rejections(checked_df: DataFrame) -> DataFrame:
    """Count rejected rows per full ``rejection_reason`` string in a quarantine table or the output of ``check_rows``."""
    reason_counts_df = checked_df.groupBy("rejection_reason").agg(
        expr("count_if(rejection_reason != '') AS rejected_rows")
    )
    return reason_counts_df.filter("rejected_rows > 0")


def count_rule_failures(raw_df: DataFrame) -> DataFrame:
    """Count the rows that fail each rule, and the rows that fail only that rule."""
    failures_df = (
        count_rejections(check_rows(raw_df))
        .selectExpr(
            f"split(rejection_reason, {quoted(REASON_SEPARATOR)}) AS codes",
            "rejected_rows",
        )
        .selectExpr(
            "explode_outer(codes) AS rule_code",
            "size(codes) = 1 AS alone",
            "rejected_rows",
        )
    )
    rules_df = literal_table(
        raw_df.sparkSession,
        {"rule_no": "int", "rule_code": "string"},
        [
            {"rule_no": n, "rule_code": code}
            for n, code in enumerate(quality_rules(), start=1)
        ],
    )
    aggregates = {
        "rule_no": "max(rule_no)",
        "failed_rows": sum_counts("rejected_rows"),
        "sole_failure_rows": sum_counts("rejected_rows", where="alone"),
    }
    return (
        union_by_name([rules_df, failures_df])
        .groupBy("rule_code")
        .agg(*to_aliased_columns(aggregates))
        .filter("rule_no IS NOT NULL")
        .selectExpr("rule_no", "* EXCEPT (rule_no)")
    )


def summarize_rejection_recovery(raw_df: DataFrame) -> DataFrame:
    """Count applications per rejection code by their recovery status since they last failed that rule.

    An application is ``corrected`` if a valid version arrived later, ``outdated`` if the warehouse only has
    an older version, and ``never_loaded`` if it has none. Rows without an id or ingestion timestamp can't be tracked.
    """
    checked_df = materialize(
        check_rows(raw_df, per_batch=True).select(
            "application_id", "landed.ingested_at", "rejection_reason"
        )
    )
    # Valid rows have an empty code. Grouping leaves at most one row per application and rule, regardless of redeliveries.
    last_seen_df = (
        checked_df.filter("application_id IS NOT NULL AND ingested_at IS NOT NULL")
        .withColumn("rule_code", explode(split("rejection_reason", REASON_SEPARATOR)))
        .groupBy("application_id", "rule_code")
        .agg(F.max("ingested_at").alias("seen_at"))
        .selectExpr(
            "*",
            "max(IF(rule_code = '', seen_at, NULL)) OVER (PARTITION BY application_id) AS valid_at",
        )
    )
    corrected_count = "count_if(valid_at > seen_at)"
    aggregates = {
        "applications": "count(*)",
        "corrected": corrected_count,
        "outdated": "count_if(valid_at <= seen_at)",
        "never_loaded": "count_if(valid_at IS NULL)",
        "corrected_pct": percent(corrected_count, "count(*)"),
        "waiting_since": "min(IF(valid_at > seen_at, NULL, seen_at))",
    }
    return (
        last_seen_df.filter("rule_code != ''")
        .groupBy("rule_code")
        .agg(*to_aliased_columns(aggregates))
    )


def profile_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return duplicate trimmed ids with their counts of occurrences, batches and distinct content hashes."""
    hashed_df = raw_df.selectExpr(
        f"{clean_text('application_id')} AS application_id",
        "batch_id",
        f"unhex({content_hash(fields_between('customer_id', 'fraud_confirmed'))}) AS content",
    ).filter("application_id IS NOT NULL")
    duplicates_df = lookup_join(
        hashed_df,
        with_size_stats(find_duplicate_keys(hashed_df, ["application_id"])),
        ["application_id"],
        "left_semi",
    )
    aggregates = {
        "occurrences": "count(*)",
        "batches": "count(DISTINCT struct(batch_id))",
        "distinct_contents": "count(DISTINCT content)",
    }
    return duplicates_df.groupBy("application_id").agg(*to_aliased_columns(aggregates))


def count_constraint_violations(raw_df: DataFrame) -> DataFrame:
    """Count the raw rows that would violate each staging constraint if no quality rule rejected them."""
    typed_df = cast_fields(
        repartition_small_input(raw_df), "source_file", "ingested_at AS raw_ingested_at"
    )
    conditions = {
        ("not_null", column): f"{column} IS NULL" for column in REQUIRED_IN_STAGING
    }
    conditions |= {
        ("length", field.name): is_too_long(field)
        for field in FIELDS
        if field.max_length
    }
    conditions |= {
        ("precision", field.name): is_too_large(field)
        for field in FIELDS
        if field.kind == "decimal"
    }
    ids_df = raw_df.selectExpr(f"{clean_text('application_id')} AS id").filter(
        "id IS NOT NULL"
    )
    counts_df = merge_summaries(
        count_where(
            typed_df,
            {
                f"{kind}_{column}": condition
                for (kind, column), condition in conditions.items()
            },
        ),
        find_duplicate_keys(ids_df, ["id"]).selectExpr(
            f"{sum_counts('occurrences')} AS unique_application_id"
        ),
    )
    constraints = [*conditions, ("unique", "application_id")]
    stack_rows = ", ".join(
        f"'{kind}', '{column}', {kind}_{column}" for kind, column in constraints
    )
    return counts_df.selectExpr(
        f"stack({len(constraints)}, {stack_rows}) AS (constraint_type, column_name, violations)"
    )


def require_constraints(raw_df: DataFrame) -> None:
    """Raise ``GateError`` if any raw row would violate a staging constraint."""
    violations = [
        row for row in count_constraint_violations(raw_df).collect() if row.violations
    ]
    if violations:
        details = ", ".join(
            f"{row.constraint_type} of {row.column_name}: {row.violations}"
            for row in violations
        )
        raise GateError(f"raw rows break staging constraints ({details})")
