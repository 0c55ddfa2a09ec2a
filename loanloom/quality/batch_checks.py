"""Per-batch quality gate for an incrementally loaded warehouse."""

from pyspark.sql import DataFrame

from loanloom.errors import GateError
from loanloom.functions.arithmetic import sum_money
from loanloom.functions.sql import any_of, to_aliased_columns
from loanloom.marts.definitions import join_dimensions
from loanloom.operators.counters import find_duplicate_keys, union_by_name
from loanloom.operators.joins import lookup_join, with_size_stats
from loanloom.operators.key_ranges import build_key_range_predicate
from loanloom.operators.versions import latest_per_key
from loanloom.plans.incremental import VERSION_ORDER, in_force
from loanloom.plans.staging import LOADED_BATCHES, account_for_rows
from loanloom.quality.layer_checks import FACT_RULES
from loanloom.schema.star import CUSTOMER, DIMENSIONS, FACT
from loanloom.schema.tables import QUARANTINE, RAW
from loanloom.session import concurrently
from loanloom.sources.warehouse import Snapshot, Warehouse

BATCH_CHECKS = "batch_checks"


def check_batches(snapshot: Snapshot) -> DataFrame:
    """Return each batch's row counts in every stored layer and whether they reconcile.

    A valid row is superseded unless it is its application's current version. Each fact row is attributed to the batch
    of that current version. A fact row with no staged version counts toward ``faulty_rows`` under a null batch ID.
    """
    versions_df = snapshot[LOADED_BATCHES.staging]
    fact_df = snapshot[FACT]
    current_df = in_force(versions_df, snapshot).select(
        "application_id", *VERSION_ORDER
    )
    current_df = with_size_stats(
        latest_per_key(current_df, ["application_id"], VERSION_ORDER).selectExpr(
            "*", "true AS is_staged"
        )
    )
    range_check_dims = [dim for dim in DIMENSIONS if dim is not CUSTOMER]
    range_predicates = concurrently(
        snapshot.spark,
        lambda dim: build_key_range_predicate(snapshot[dim.table], dim.key),
        range_check_dims,
    )
    membership_exprs = {
        f"in_{dim.table}": predicate
        for dim, predicate in zip(range_check_dims, range_predicates)
        if predicate
    }
    join_dims = [dim for dim in DIMENSIONS if f"in_{dim.table}" not in membership_exprs]
    dimension_dfs = {
        dim.table: snapshot[dim.table].selectExpr("*", f"true AS in_{dim.table}")
        for dim in join_dims
    }
    joined_df = join_dimensions(
        fact_df.select("*", *to_aliased_columns(membership_exprs)),
        dimension_dfs,
        join_dims,
        how="left",
    )
    for lookup_df in (
        current_df,
        with_size_stats(find_duplicate_keys(fact_df, ["application_id"])),
    ):
        joined_df = lookup_join(
            joined_df,
            lookup_df,
            ["application_id"],
            spread_by="application_key",
            source=fact_df,
        )

    violation_conditions = [
        "occurrences > 1",
        "is_staged IS NULL",
        *(f"in_{dim.table} IS NOT TRUE" for dim in DIMENSIONS),
    ]
    fact_aggregations = {
        "fact_rows": "count(*)",
        "requested_total": sum_money("requested_amount"),
        "income_total": sum_money("monthly_income"),
        "faulty_rows": f"count_if({any_of([*violation_conditions, *FACT_RULES.values()])})",
    }
    layer_metrics_df = union_by_name(
        [
            account_for_rows(
                "batch_id", snapshot[RAW], versions_df, snapshot[QUARANTINE]
            ),
            current_df.groupBy("batch_id").agg(
                *to_aliased_columns({"current_rows": "count(*)"})
            ),
            joined_df.groupBy("batch_id").agg(*to_aliased_columns(fact_aggregations)),
        ]
    )
    batch_aggregations = {
        name: f"coalesce(max({name}), 0)" for name in layer_metrics_df.columns[1:]
    }
    is_reconciled = "raw_rows = valid_rows + rejected_rows AND current_rows = fact_rows AND faulty_rows = 0"
    return (
        layer_metrics_df.groupBy("batch_id")
        .agg(*to_aliased_columns(batch_aggregations))
        .selectExpr(
            "batch_id",
            "raw_rows",
            "valid_rows",
            "rejected_rows",
            "valid_rows - current_rows AS superseded_rows",
            *fact_aggregations,
            f"{is_reconciled} AS passed",
        )
    )


def run_batch_gate(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Write and return the ``check_batches`` results. If ``strict`` is set, raise after writing if any batch fails."""
    with warehouse.transaction() as transaction:
        checks_df = transaction.replace(BATCH_CHECKS, check_batches(transaction))
    if strict and (failed_batch := checks_df.filter("NOT passed").first()):
        raise GateError(f"not all batches reconcile, such as {failed_batch.asDict()}")
    return checks_df
