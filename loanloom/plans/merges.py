"""Merge staged applications into an existing star schema. Existing surrogate keys never change."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql import struct_of
from loanloom.operators.counters import row_counts, merge_summaries, union_by_name
from loanloom.operators.joins import (
    lookup_join,
    lookup_join_all,
    with_size_stats,
    prefilter_by_keys,
    join_one_to_one,
)
from loanloom.operators.keys import (
    assign_ids_from_positions,
    add_sequential_ids,
    materialize_positions,
    materialize_positions_by_flag,
)
from loanloom.plans.outcomes import with_kept_findings
from loanloom.plans.star import build_calendar, resolve_keys, extract_dimension_members
from loanloom.quality.layer_checks import count_key_violations, require_no_violations
from loanloom.schema.star import (
    CALENDAR,
    CREDIT_PROFILE,
    CUSTOMER,
    DIGITAL_RISK,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT,
    FACT_VALUES,
    STAR_TABLES,
    Dimension,
)
from loanloom.schema.tables import COLUMNS
from loanloom.session import concurrently
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import Tables
from loanloom.sources.updates import detach_matching_files, upsert_rows
from loanloom.sources.warehouse import Snapshot, Transaction

# Greater than any YYYYMMDD value, so fallback keys cannot collide with regular date keys.
_FIRST_FALLBACK_DATE_KEY = 100_000_000

# In these dimensions, the same profile may be stored under multiple surrogate keys.
_PROFILE_DIMENSIONS = (CREDIT_PROFILE, DIGITAL_RISK)

_FACT_CONTENT_COLUMNS = (*DIMENSION_KEYS, *FACT_VALUES)


def get_next_surrogate_keys(star: Snapshot) -> dict[str, int]:
    """Return the next available value of each surrogate key.

    Foreign keys in the fact table count as used, so an orphan key never matches an unrelated new dimension member.
    """
    next_keys = dict.fromkeys(("application_key", *DIMENSION_KEYS), 1)
    max_key_dfs = [
        star[table].selectExpr(
            *(f"max({key}) AS {key}" for key in next_keys if key in COLUMNS[table])
        )
        for table in STAR_TABLES
        if table in star
    ]
    if max_key_dfs:
        next_keys |= {
            key: (max_value or 0) + 1
            for key, max_value in merge_summaries(*max_key_dfs).first().asDict().items()
        }
    return next_keys


def merge_dimension(
    transaction: Transaction, dimension: Dimension, staged_df: DataFrame, first_key: int
) -> DataFrame:
    """Insert new dimension members from staging, with surrogate keys starting at ``first_key``.

    Only the customer dimension also updates existing members. Returns the written rows with their ``merge_action``.
    """
    if dimension is CUSTOMER:
        return _merge_customers(
            transaction, extract_dimension_members(CUSTOMER, staged_df), first_key
        )
    existing_df = transaction[dimension.table]
    if dimension is CALENDAR:
        inserts_df = _find_missing_dates(existing_df, staged_df, first_key)
    else:
        natural_keys_df = existing_df.select(*dimension.identity).distinct()
        new_members_df = join_one_to_one(
            extract_dimension_members(dimension, staged_df),
            natural_keys_df,
            dimension.identity,
            "left_anti",
            nulls_match=True,
        )
        inserts_df = add_sequential_ids(new_members_df, dimension.key, start=first_key)
    return transaction.append(dimension.table, inserts_df).selectExpr(
        "*", "'insert' AS merge_action"
    )


def _merge_customers(
    transaction: Transaction, customers_df: DataFrame, first_key: int
) -> DataFrame:
    changes_df = _detect_customer_changes(
        transaction[CUSTOMER.table], customers_df, first_key
    )
    return upsert_rows(
        transaction, CUSTOMER.table, changes_df, [CUSTOMER.key], notes=["merge_action"]
    )


def _detect_customer_changes(
    existing_df: DataFrame, customers_df: DataFrame, first_key: int
) -> DataFrame:
    attributes_expr = struct_of(CUSTOMER.attributes)
    previous_df = existing_df.selectExpr(
        "customer_id", CUSTOMER.key, f"{attributes_expr} AS stored_attributes"
    )
    changes_df = (
        join_one_to_one(customers_df, previous_df, ["customer_id"])
        .filter(f"NOT ({attributes_expr} <=> stored_attributes)")
        .selectExpr(
            *CUSTOMER.columns,
            f"IF({CUSTOMER.key} IS NULL, 'insert', 'update') AS merge_action",
        )
    )
    materialized_df = materialize_positions(changes_df, "merge_action")
    inserts_df = assign_ids_from_positions(
        materialized_df.filter("merge_action = 'insert'").drop(CUSTOMER.key),
        CUSTOMER.key,
        first_key,
    )
    return inserts_df.union(
        materialized_df.filter("merge_action = 'update'").select(inserts_df.columns)
    )


def _find_missing_dates(
    calendar_df: DataFrame, staged_df: DataFrame, first_key: int
) -> DataFrame:
    """Return missing calendar rows for the staged date range, using a fallback key if another row has the date's key."""
    used_keys_df = calendar_df.selectExpr(CALENDAR.key, "true AS is_taken")
    return (
        build_calendar(staged_df)
        .join(calendar_df, "full_date", "left_anti")
        .join(used_keys_df, CALENDAR.key, "left")
        .withColumn(
            CALENDAR.key,
            expr(
                f"{CALENDAR.key} + IF(is_taken, {max(first_key, _FIRST_FALLBACK_DATE_KEY)}, 0)"
            ),
        )
        .select(*CALENDAR.columns)
    )


def merge_star(
    transaction: Transaction,
    staged_df: DataFrame,
    customers_df: DataFrame | None = None,
    deletes_df: DataFrame | None = None,
) -> DataFrame:
    """Merge staging (one row per application) into all seven star tables and return the inserted and updated fact rows.

    ``customers_df`` has one row per customer to merge and defaults to each customer's latest staged record. Only fact
    files containing a staged ID are read in full: they are joined once and rewritten with a ``merge_action`` annotation.
    The same pass deletes each ``application_id`` in ``deletes_df``; these IDs must not also appear in staging.
    Raises if a changed row has an orphan key, or if the fact row count did not change by exactly inserts minus deletes.
    """
    previous_tables = {table: transaction[table] for table in STAR_TABLES}
    next_keys = get_next_surrogate_keys(transaction)

    def run_dimension_merge(dimension: Dimension) -> None:
        if dimension is CUSTOMER and customers_df is not None:
            _merge_customers(transaction, customers_df, next_keys[CUSTOMER.key])
        else:
            merge_dimension(transaction, dimension, staged_df, next_keys[dimension.key])

    concurrently(transaction.spark, run_dimension_merge, DIMENSIONS)
    tombstone_dfs = (
        []
        if deletes_df is None
        else [deletes_df.selectExpr("application_id", "true AS is_removed").distinct()]
    )
    existing_df = detach_matching_files(
        transaction,
        FACT,
        union_by_name(
            df.select("application_id") for df in (staged_df, *tombstone_dfs)
        ),
    )
    incoming_df = _materialize_keyed_rows(transaction, staged_df, existing_df)

    incoming_values_expr = f"{struct_of(_FACT_CONTENT_COLUMNS)} AS offer"
    update_candidates_df = incoming_df.filter("NOT is_new").selectExpr(
        "application_id", incoming_values_expr, "false AS is_removed"
    )
    merge_source_df = with_size_stats(
        union_by_name([update_candidates_df, *tombstone_dfs])
    )
    joined_df = materialize(
        lookup_join(
            existing_df,
            merge_source_df,
            ["application_id"],
            spread_by="application_key",
        )
    )
    new_rows_df = assign_ids_from_positions(
        incoming_df.filter("is_new").drop("is_new"),
        "application_key",
        next_keys["application_key"],
    )
    output_dfs = [
        joined_df.filter("is_removed IS NULL").selectExpr(
            *existing_df.columns, "'unchanged' AS merge_action"
        ),
        _detect_fact_updates(
            joined_df.filter("offer IS NOT NULL"),
            previous_tables[CALENDAR.table],
            transaction,
        ),
        new_rows_df.selectExpr("*", "'insert' AS merge_action"),
    ]
    changes_df = transaction.append(
        FACT, union_by_name(output_dfs), notes=["merge_action"]
    ).filter("merge_action != 'unchanged'")

    dimension_dfs = {
        dim.table: prefilter_by_keys(transaction[dim.table], changes_df, [dim.key])
        for dim in DIMENSIONS
    }
    inserted_df = changes_df.filter("merge_action = 'insert'")
    removed_df = joined_df.filter("is_removed")
    counts_df = row_counts(
        {
            "stored": previous_tables[FACT],
            "inserted": inserted_df,
            "removed": removed_df,
            "merged": transaction[FACT],
        }
    )
    count_mismatch_df = counts_df.selectExpr(
        "merged - stored - inserted + removed AS rows_beyond_inserts"
    )
    require_no_violations(
        "the merged star",
        count_key_violations(changes_df, dimension_dfs),
        count_mismatch_df,
    )
    return changes_df


def _materialize_keyed_rows(
    transaction: Transaction, staged_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the staged rows with their dimension keys and an ``is_new`` flag for IDs not in ``existing_df``.

    Rows are materialized once, in date order and with stable positions, so new rows can be assigned keys from the same files.
    """
    existing_ids_df = existing_df.selectExpr(
        "application_id", "true AS is_stored"
    ).distinct()
    matched_ids_df = with_size_stats(
        join_one_to_one(
            staged_df.select("application_id"),
            existing_ids_df,
            ["application_id"],
            "inner",
        ).distinct()
    )
    resolved_df = with_kept_findings(
        resolve_keys(staged_df, transaction), transaction, source=staged_df
    )
    flagged_df = resolved_df.join(matched_ids_df, "application_id", "left")
    incoming_df = flagged_df.selectExpr(
        "application_id", *_FACT_CONTENT_COLUMNS, "is_stored IS NULL AS is_new"
    )
    return materialize_positions_by_flag(
        incoming_df.sortWithinPartitions(CALENDAR.key), "is_new"
    )


def _detect_fact_updates(
    matched_df: DataFrame, previous_calendar_df: DataFrame, star: Tables
) -> DataFrame:
    """Apply the incoming values (``offer``) to matched rows that differ or have an orphan key; leave the rest unchanged.

    Equal keys imply equal members, so profiles are looked up in the merged ``star`` only for rows that differ solely
    in their keys. A date key may have been an orphan before this merge, so it is checked against ``previous_calendar_df``.
    """

    def build_match_predicate(columns: Iterable[str]) -> str:
        return " AND ".join(f"{column} <=> offer.{column}" for column in columns)

    profile_keys = [dimension.key for dimension in _PROFILE_DIMENSIONS]
    values_match = build_match_predicate(
        column
        for column in _FACT_CONTENT_COLUMNS
        if column not in (CALENDAR.key, *profile_keys)
    )
    is_rekeyed = f"{values_match} AND NOT ({build_match_predicate(profile_keys)})"
    rekeyed_df = with_size_stats(matched_df.filter(is_rekeyed))
    compared_df = matched_df.filter(f"NOT ({is_rekeyed})").selectExpr(
        "*", f"{values_match} AS same"
    )
    if not rekeyed_df.isEmpty():
        compared_df = compared_df.unionByName(_compare_profiles(rekeyed_df, star))
    date_lookup_df = previous_calendar_df.selectExpr(
        CALENDAR.key, "array(full_date) AS day"
    )
    compared_df = lookup_join(
        compared_df,
        date_lookup_df,
        [CALENDAR.key],
        spread_by="application_key",
        source=matched_df,
    )
    return compared_df.withColumn(
        "same", expr("same AND day <=> array(offer.application_date)")
    ).selectExpr(
        "application_key",
        "application_id",
        *(
            f"IF(same, {column}, offer.{column}) AS {column}"
            for column in _FACT_CONTENT_COLUMNS
        ),
        "IF(same, 'unchanged', 'update') AS merge_action",
    )


def _compare_profiles(df: DataFrame, star: Tables) -> DataFrame:
    """Add a ``same`` flag indicating whether the existing and incoming (``offer``) keys reference identical profiles."""
    key_exprs, lookups = [], []
    for dim in _PROFILE_DIMENSIONS:
        profiles_df = star[dim.table].selectExpr(dim.key, struct_of(dim.identity))
        for side, key in (("stored", dim.key), ("offered", f"offer.{dim.key}")):
            key_exprs.append(f"{key} AS {side}_{dim.key}")
            lookups.append(
                (
                    profiles_df.toDF(f"{side}_{dim.key}", f"{side}_{dim.table}"),
                    [f"{side}_{dim.key}"],
                )
            )
    profiles_match = " AND ".join(
        f"stored_{dim.table} <=> offered_{dim.table}" for dim in _PROFILE_DIMENSIONS
    )
    joined_df = lookup_join_all(
        df.selectExpr("*", *key_exprs), lookups, spread_by="application_key"
    )
    return joined_df.selectExpr(*df.columns, f"{profiles_match} AS same")
