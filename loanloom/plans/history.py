"""SCD Type 2 customer history. The star schema keeps only the latest version of each customer."""

from pyspark.sql import DataFrame

from loanloom.functions.sql import struct_of
from loanloom.operators.versions import latest_per_key
from loanloom.schema.fields import CUSTOMER_ATTRIBUTES
from loanloom.schema.star import CUSTOMER_RECENCY

CUSTOMER_HISTORY = "customer_history"


def build_customer_history(staging_df: DataFrame) -> DataFrame:
    """Return one row per customer and date range over which their attributes were unchanged.

    Applications are first deduplicated to one per customer and day, so even a heavily skewed placeholder ID
    adds at most one row per calendar day to its window partition.
    """
    attributes_df = staging_df.selectExpr(
        "customer_id",
        *CUSTOMER_RECENCY,
        f"{struct_of(CUSTOMER_ATTRIBUTES)} AS attributes",
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY application_date)"
    return (
        latest_per_key(
            attributes_df, ["customer_id", "application_date"], CUSTOMER_RECENCY
        )
        .selectExpr("*", f"lag(attributes) {customer_window} AS attributes_before")
        .filter("NOT (attributes <=> attributes_before)")
        .selectExpr(
            "customer_id",
            f"row_number() {customer_window} AS version_no",
            "application_date AS valid_from",
            f"lead(application_date) {customer_window} AS valid_to",
            f"lead(application_date) {customer_window} IS NULL AS is_current",
            "attributes.*",
        )
    )
