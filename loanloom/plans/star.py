"""Full refresh of the star schema from staging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.dates import calendar_attributes, date_key
from loanloom.functions.derived import CHANNEL_GROUP, COUNTRY, REGION
from loanloom.functions.sql import to_aliased_columns, quoted
from loanloom.operators.counters import count_where, merge_summaries
from loanloom.operators.joins import lookup_join_all
from loanloom.operators.keys import add_sequential_ids
from loanloom.operators.versions import latest_per_key
from loanloom.quality.layer_checks import (
    count_fact_shortfall,
    count_key_violations,
    require_no_violations,
)
from loanloom.schema.star import (
    CALENDAR,
    CHANNEL,
    CUSTOMER,
    CUSTOMER_RECENCY,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT,
    FACT_VALUES,
    JOIN_ORDER,
    LOCATION,
    Dimension,
)
from loanloom.session import concurrently
from loanloom.sources.tables import Tables
from loanloom.sources.updates import upsert_rows
from loanloom.sources.warehouse import Transaction

FACT_LOOKUPS = "fact_lookups"
FACT_SHORTFALL = "fact_shortfall"

_DERIVED_ATTRIBUTES = {
    LOCATION: {"region": REGION, "country": quoted(COUNTRY)},
    CHANNEL: {"channel_group": CHANNEL_GROUP},
}

# These dimensions get surrogate keys in natural key order. The two profile dimensions skip that sort.
_SORTED_DIMENSIONS = (CUSTOMER, LOCATION, CHANNEL)


def build_calendar(staged_df: DataFrame) -> DataFrame:
    """Build one calendar row per day from the earliest to the latest application date."""
    date_range_df = staged_df.selectExpr(
        "min(application_date) AS first_day", "max(application_date) AS last_day"
    )
    days_df = date_range_df.selectExpr(
        "explode(sequence(unix_date(first_day), unix_date(last_day))) AS epoch_day"
    )
    return days_df.selectExpr("date_from_unix_date(epoch_day) AS full_date").select(
        to_aliased_columns(
            {
                CALENDAR.key: date_key("full_date"),
                "full_date": "full_date",
                **calendar_attributes("full_date"),
            }
        )
    )


def extract_dimension_members(dimension: Dimension, staged_df: DataFrame) -> DataFrame:
    """Extract the deduplicated members of a non-calendar dimension from staging, without surrogate keys."""
    if dimension is CUSTOMER:
        customers_df = staged_df.select(
            *CUSTOMER.identity, *CUSTOMER.attributes, *CUSTOMER_RECENCY
        )
        return latest_per_key(customers_df, CUSTOMER.identity, CUSTOMER_RECENCY).drop(
            *CUSTOMER_RECENCY
        )
    return (
        staged_df.select(*dimension.identity)
        .distinct()
        .select("*", *to_aliased_columns(_DERIVED_ATTRIBUTES.get(dimension, {})))
    )


def refresh_dimension(
    transaction: Transaction, dimension: Dimension, staged_df: DataFrame
) -> None:
    """Overwrite a dimension, with surrogate keys starting at 1. The calendar is upserted instead to preserve existing dates."""
    if dimension is CALENDAR:
        upsert_rows(
            transaction, CALENDAR.table, build_calendar(staged_df), [CALENDAR.key]
        )
        return
    sort_columns = dimension.identity if dimension in _SORTED_DIMENSIONS else ()
    transaction.replace(
        dimension.table,
        add_sequential_ids(
            extract_dimension_members(dimension, staged_df),
            dimension.key,
            order_by=sort_columns,
        ),
    )


def refresh_dimensions(transaction: Transaction, staged_df: DataFrame) -> None:
    """Refresh all six dimensions concurrently."""
    concurrently(
        transaction.spark,
        lambda dimension: refresh_dimension(transaction, dimension, staged_df),
        DIMENSIONS,
    )


def resolve_keys(
    staged_df: DataFrame, star: Tables, dimensions: Sequence[Dimension] = JOIN_ORDER
) -> DataFrame:
    """Add each dimension's surrogate key to the staged rows, or null where no member matches.

    Joins are null-safe, and duplicate members resolve to their lowest surrogate key.
    """

    def build_key_lookup(dimension: Dimension) -> DataFrame:
        return (
            star[dimension.table]
            .groupBy(*dimension.identity)
            .agg(*to_aliased_columns({dimension.key: f"min({dimension.key})"}))
        )

    with_date_df = staged_df.selectExpr("*", "application_date AS full_date")
    lookups = [
        (build_key_lookup(dimension), dimension.identity) for dimension in dimensions
    ]
    return lookup_join_all(
        with_date_df, lookups, nulls_match=True, spread_by="application_id"
    ).drop("full_date")


def fact_rows(resolved_df: DataFrame, first_key: int = 1) -> DataFrame:
    """Build fact rows with sequential application keys from staged rows with resolved dimension keys.

    Each file is sorted by date so that range queries on ``date_key`` can skip most of its Parquet pages.
    """
    sorted_df = resolved_df.select(
        "application_id", *DIMENSION_KEYS, *FACT_VALUES
    ).sortWithinPartitions(CALENDAR.key)
    return add_sequential_ids(sorted_df, "application_key", start=first_key)


def refresh_fact(transaction: Transaction, staged_df: DataFrame) -> None:
    """Overwrite the fact table. Raises if its row count differs from staging or a key constraint is violated."""
    fact_df = transaction.replace(FACT, fact_rows(resolve_keys(staged_df, transaction)))
    violations_df = count_key_violations(
        fact_df, transaction, unique=["application_key", "application_id"]
    )
    require_no_violations(
        "the rebuilt star", violations_df, count_fact_shortfall(staged_df, fact_df)
    )


def refresh_star(transaction: Transaction, staged_df: DataFrame) -> None:
    """Run a full refresh of the dimensions and the fact table."""
    refresh_dimensions(transaction, staged_df)
    refresh_fact(transaction, staged_df)


def load_matching_fact(
    transaction: Transaction, staged_df: DataFrame, star: Tables
) -> None:
    """Overwrite the fact table with the applications that match an existing member in every dimension of ``star``.

    Also writes each application's lookup results for inspection, and a single-row summary of the unmatched rows.
    """
    all_keys_resolved = " AND ".join(f"{key} IS NOT NULL" for key in DIMENSION_KEYS)
    resolved_df = resolve_keys(staged_df, star).selectExpr(
        "application_id",
        *DIMENSION_KEYS,
        f"{all_keys_resolved} AS loaded",
        *FACT_VALUES,
    )
    lookups_df = transaction.replace(FACT_LOOKUPS, resolved_df)
    fact_df = transaction.replace(FACT, fact_rows(lookups_df.filter("loaded")))
    missing_key_conditions = {
        f"missing_{key}": f"{key} IS NULL" for key in DIMENSION_KEYS
    }
    transaction.replace(
        FACT_SHORTFALL,
        merge_summaries(
            count_fact_shortfall(staged_df, fact_df),
            count_where(lookups_df, missing_key_conditions),
        ),
    )
