"""Reconciliation reports that identify the specific differences between layers, which quality gates only flag."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from loanloom.functions.sql import (
    concat_matching_labels,
    first_matching_label,
    to_aliased_columns,
)
from loanloom.operators.counters import find_duplicate_keys, union_by_name
from loanloom.schema.star import FACT_VALUES


def find_duplicate_applications(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate application ids within each named ``layer``."""
    ids_df = union_by_name(
        df.select(lit(name).alias("layer"), "application_id")
        for name, df in layers.items()
    )
    return find_duplicate_keys(ids_df, ["layer", "application_id"])


def reconcile_landing(raw_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Compare raw row counts with the audit log for each landed batch and each incremental run."""
    batch_counts_df = raw_df.groupBy("batch_id").agg(count("*").alias("found"))
    finding_conditions = {
        "not_logged": "run_status IS NULL",
        "no_count": "logged_rows IS NULL",
        "rows_missing": "landed_rows < logged_rows",
        "rows_extra": "landed_rows > logged_rows",
    }
    return (
        batch_counts_df.join(audit_df, "batch_id", "full")
        .filter("found IS NOT NULL OR load_type = 'incremental'")
        .selectExpr(
            "batch_id",
            "status AS run_status",
            "raw_rows AS logged_rows",
            "coalesce(found, 0) AS landed_rows",
        )
        .selectExpr(
            "*",
            "landed_rows - logged_rows AS difference",
            f"{first_matching_label(finding_conditions, 'match')} AS finding",
        )
    )


def reconcile_fact(staged_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return applications that are missing from either table, duplicated in the fact table, or have mismatched values.

    A field differs if and only if it isn't constant across an id's rows in both tables, so a single aggregation
    replaces a full outer join, no matter how many times an id was loaded.
    """
    compared_columns = ["application_id", *FACT_VALUES]
    combined_df = staged_df.selectExpr(*compared_columns, "false AS in_fact").union(
        fact_df.selectExpr(*compared_columns, "true AS in_fact")
    )
    mismatch_conditions = {
        name: f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in FACT_VALUES
    }
    aggregates = {
        "fact_rows": "count_if(in_fact)",
        "is_staged": "bool_or(NOT in_fact)",
        "fields": concat_matching_labels(mismatch_conditions),
    }
    finding_conditions = {
        "missing_in_fact": "fact_rows = 0",
        "missing_in_staging": "NOT is_staged",
        "repeated_in_fact": "fact_rows > 1",
        "values_differ": "fields != ''",
    }
    return (
        combined_df.groupBy("application_id")
        .agg(*to_aliased_columns(aggregates))
        .selectExpr(
            "application_id",
            f"{first_matching_label(finding_conditions)} AS finding",
            "fact_rows",
            "IF(is_staged AND fact_rows > 0 AND fields != '', fields, NULL) AS differing_fields",
        )
        .filter("finding IS NOT NULL")
    )
