"""Data quality checks for the stored staging table and star schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.errors import GateError
from loanloom.functions.arithmetic import sum_counts
from loanloom.functions.dates import date_key
from loanloom.functions.sql import to_aliased_columns, quoted
from loanloom.operators.counters import (
    count_where,
    summarize_uniqueness,
    null_conditions,
    row_counts,
    merge_summaries,
    union_by_name,
)
from loanloom.quality.profiles import REQUIRED_IN_STAGING
from loanloom.quality.rules import is_disallowed
from loanloom.schema.fields import FIELDS_BY_NAME
from loanloom.schema.star import (
    CALENDAR,
    CHANNEL,
    CREDIT_PROFILE,
    CUSTOMER,
    DIGITAL_RISK,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT,
    LOCATION,
)
from loanloom.sources.tables import Tables

# These rules are rechecked on stored values because rounding or manual edits can introduce violations.
_CRITICAL_RULES = {
    "invalid_age": is_disallowed(FIELDS_BY_NAME["age"]),
    "invalid_income": is_disallowed(FIELDS_BY_NAME["monthly_income"]),
    "invalid_requested_amount": is_disallowed(FIELDS_BY_NAME["requested_amount"]),
    "invalid_approved_amount": "approved_amount > requested_amount",
    "invalid_score": is_disallowed(FIELDS_BY_NAME["credit_score_internal"]),
    "invalid_risk_band": is_disallowed(FIELDS_BY_NAME["risk_band"]),
}

# Quality gate column names for each dimension's row count and orphan fact row count.
_KEY_COUNTERS = {
    CUSTOMER: ("customers", "orphan_customer"),
    LOCATION: ("locations", "orphan_location"),
    CHANNEL: ("channels", "orphan_channel"),
    CREDIT_PROFILE: ("credit_profiles", "orphan_credit_profile"),
    DIGITAL_RISK: ("digital_profiles", "orphan_digital_profile"),
    CALENDAR: ("calendar_days", "orphan_date"),
}
_SIZES, _ORPHANS = zip(*_KEY_COUNTERS.values())


def _select_critical_rules(*names: str) -> dict[str, str]:
    return {name: _CRITICAL_RULES[name] for name in names}


FACT_RULES = {
    **_select_critical_rules(
        "invalid_requested_amount",
        "invalid_approved_amount",
        "invalid_risk_band",
        "invalid_score",
    ),
    "invalid_date_key": f"date_key != {date_key('application_date')}",
}


def require_reconciled_counts(counts: Mapping[str, int]) -> None:
    """Raise ``GateError`` unless the valid and rejected row counts sum to the raw row count."""
    if counts["raw_rows"] != counts["valid_rows"] + counts["rejected_rows"]:
        raise GateError(f"staging lost or multiplied rows: {dict(counts)}")


def require_no_violations(dataset_label: str, *summary_dfs: DataFrame) -> None:
    """Raise ``GateError`` if any count in the single-row summaries is nonzero."""
    counts = merge_summaries(*summary_dfs).first().asDict()
    if violations := {name: count for name, count in counts.items() if count}:
        raise GateError(f"{dataset_label} failed its checks: {violations}")


def count_staging_layer(
    raw_df: DataFrame, staged_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Count the raw, staging and quarantine rows independently."""
    return row_counts(
        {"raw_rows": raw_df, "valid_rows": staged_df, "rejected_rows": rejected_df}
    )


def check_staging_refresh(
    raw_df: DataFrame, staged_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return a single-row summary of row count reconciliation, duplicate IDs and amounts invalidated by rounding."""
    rules = _select_critical_rules("invalid_income", "invalid_requested_amount")
    violation_columns = ["duplicate_ids", *rules]
    is_reconciled = "raw_rows = valid_rows + rejected_rows"
    counts_df = count_staging_layer(raw_df, staged_df, rejected_df)
    return merge_summaries(
        counts_df,
        summarize_uniqueness(staged_df, "application_id"),
        count_where(staged_df, rules),
    ).selectExpr(
        *counts_df.columns,
        "valid_rows + rejected_rows AS processed_rows",
        f"{is_reconciled} AS reconciled",
        *violation_columns,
        f"{is_reconciled} AND {' + '.join(violation_columns)} = 0 AS passed",
    )


def check_stored_staging(staged_df: DataFrame) -> DataFrame:
    """Return a single row with counts of duplicate IDs, missing required values and critical rule violations."""
    conditions = null_conditions(*REQUIRED_IN_STAGING) | _CRITICAL_RULES
    return merge_summaries(
        summarize_uniqueness(staged_df, "application_id"),
        count_where(staged_df, conditions),
    ).selectExpr("row_count AS staging_rows", "duplicate_ids", *conditions)


def _count_key_usage(fact_df: DataFrame, star: Tables) -> DataFrame:
    """Count the fact rows (``uses``) and dimension rows (``members``) for each ``dimension`` index and ``key``.

    All six foreign keys are unpivoted and matched in one aggregation. Unlike six anti-joins, this scans the fact
    table once and partially aggregates hot keys before the shuffle.
    """
    fact_keys_df = fact_df.selectExpr(
        f"posexplode(array({', '.join(DIMENSION_KEYS)})) AS (dimension, key)",
        "true AS in_fact",
    )
    dimension_key_dfs = [
        star[dimension.table].selectExpr(
            f"{index} AS dimension", f"{dimension.key} AS key", "false AS in_fact"
        )
        for index, dimension in enumerate(DIMENSIONS)
    ]
    aggregations = {"uses": "count_if(in_fact)", "members": "count_if(NOT in_fact)"}
    return (
        union_by_name([fact_keys_df, *dimension_key_dfs])
        .groupBy("dimension", "key")
        .agg(*to_aliased_columns(aggregations))
    )


def list_orphan_keys(star: Tables) -> DataFrame:
    """Return each foreign key missing from its dimension, with the number of fact rows it excludes from the marts."""
    table_names_sql = ", ".join(quoted(dimension.table) for dimension in DIMENSIONS)
    orphans_df = _count_key_usage(star[FACT], star).filter("members = 0")
    return orphans_df.selectExpr(
        f"array({table_names_sql})[dimension] AS dimension",
        "key AS missing_key",
        "uses AS fact_rows",
    )


def count_keys(fact_df: DataFrame, star: Tables) -> DataFrame:
    """Return a single row with each dimension's row and orphan counts, plus ``unsound_keys`` (null or duplicate dimension keys)."""
    aggregations = {"unsound_keys": "count_if(members > IF(key IS NULL, 0, 1))"}
    for index, dimension in enumerate(DIMENSIONS):
        row_count_column, orphan_count_column = _KEY_COUNTERS[dimension]
        aggregations[row_count_column] = sum_counts(
            "members", where=f"dimension = {index}"
        )
        aggregations[orphan_count_column] = sum_counts(
            "uses", where=f"dimension = {index} AND (members = 0 OR key IS NULL)"
        )
    return _count_key_usage(fact_df, star).select(to_aliased_columns(aggregations))


def count_key_violations(
    fact_df: DataFrame, star: Tables, unique: Sequence[str] = ()
) -> DataFrame:
    """Return a single row counting orphans, null or duplicate dimension keys, and nulls or duplicates in ``unique`` columns."""
    uniqueness_dfs = [
        summarize_uniqueness(fact_df, column).selectExpr(
            f"row_count - distinct_ids AS unsound_{column}"
        )
        for column in unique
    ]
    return merge_summaries(count_keys(fact_df, star).drop(*_SIZES), *uniqueness_dfs)


def count_fact_shortfall(staged_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return a single row with the staging row count minus the fact row count."""
    return row_counts({"staged": staged_df, "loaded": fact_df}).selectExpr(
        "staged - loaded AS shortfall"
    )


def check_star(staged_df: DataFrame, star: Tables, strict: bool = False) -> DataFrame:
    """Return a single-row summary of the star schema's row counts, duplicate IDs, orphans and critical rule violations.

    If ``strict`` is set, raise ``GateError`` instead when the fact and staging row counts differ.
    """
    fact_df = star[FACT]
    if strict:
        require_no_violations(
            "the stored star", count_fact_shortfall(staged_df, fact_df)
        )
    violation_columns = ["duplicate_ids", *_ORPHANS, *FACT_RULES]
    return merge_summaries(
        row_counts({"staging_rows": staged_df}),
        summarize_uniqueness(fact_df, "application_id"),
        count_keys(fact_df, star),
        count_where(fact_df, FACT_RULES),
    ).selectExpr(
        "staging_rows",
        "row_count AS fact_rows",
        *_SIZES,
        *violation_columns,
        f"staging_rows = row_count AND {' + '.join(violation_columns)} = 0 AS passed",
    )
