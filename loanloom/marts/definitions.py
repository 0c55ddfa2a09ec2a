"""Definitions of the five marts. Each can be built as a DataFrame or published as a view."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc_nulls_first

from loanloom.errors import GateError
from loanloom.functions.derived import (
    AFFORDABILITY_RATIOS,
    CHANNEL_GROUP,
    DECISION_FLAGS,
    REGION,
    ELIGIBLE_FOR_DEFAULT_MODEL,
    ELIGIBLE_FOR_FRAUD_MODEL,
)
from loanloom.functions.measures import measure_expressions
from loanloom.functions.sql import to_aliased_columns
from loanloom.operators.joins import filter_existing_keys, lookup_join_all
from loanloom.operators.sizes import will_be_broadcast
from loanloom.schema.fields import (
    CREDIT_PROFILE_FIELDS,
    CUSTOMER_ATTRIBUTES,
    DIGITAL_SIGNALS,
    LOAN_FIELDS,
    REQUEST_FIELDS,
    fields_between,
)
from loanloom.schema.star import (
    CALENDAR,
    CHANNEL,
    CREDIT_PROFILE,
    CUSTOMER,
    DIGITAL_RISK,
    FACT,
    JOIN_ORDER,
    LOCATION,
    Dimension,
)
from loanloom.sources.tables import Tables


@dataclass(frozen=True, eq=False)
class Mart:
    """A mart defined as a projection or an aggregation.

    ``columns`` maps output names to SQL expressions, ``key`` defines the grain, and ``dimensions`` lists
    the dimensions whose columns the mart reads.
    """

    name: str
    view: str
    description: str
    key: tuple[str, ...]
    columns: dict[str, str]
    group_by: tuple[str, ...] = ()
    dimensions: tuple[Dimension, ...] = JOIN_ORDER

    def build(self, source_df: DataFrame) -> DataFrame:
        if self.group_by:
            return source_df.groupBy(*self.group_by).agg(
                *to_aliased_columns(self.columns)
            )
        return source_df.select(to_aliased_columns(self.columns))

    def from_star(self, star_tables: Tables) -> DataFrame:
        """Build this mart on top of the application view, joining only the dimensions it needs."""
        return self.build(build_application_view(star_tables, self.dimensions))

    def statement(self, from_clause: str) -> str:
        """Return the mart's query as a SQL SELECT statement over ``from_clause``."""
        select_exprs = [
            *self.group_by,
            *(f"{expression} AS {name}" for name, expression in self.columns.items()),
        ]
        group_by_clause = (
            f" GROUP BY {', '.join(self.group_by)}" if self.group_by else ""
        )
        return f"SELECT {', '.join(select_exprs)} FROM {from_clause}{group_by_clause}"


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


APPLICATION_360 = Mart(
    "application_360",
    "vw_credit_application_360",
    "One row per application with its date, place, channel, customer, profiles, decision and outcomes.",
    key=("application_id",),
    columns={
        **_passthrough_columns(
            "application_key",
            "application_id",
            "date_key",
            "customer_key",
            "customer_id",
        ),
        **_passthrough_columns(
            "location_key", "channel_key", "credit_profile_key", "digital_risk_key"
        ),
        "application_date": "full_date",
        **_passthrough_columns(
            *CALENDAR.attributes, "uf", "region", "country", "channel", "channel_group"
        ),
        **_passthrough_columns(
            *CUSTOMER_ATTRIBUTES, *CREDIT_PROFILE_FIELDS, *DIGITAL_SIGNALS, *LOAN_FIELDS
        ),
        **DECISION_FLAGS,
        **AFFORDABILITY_RATIOS,
    },
)

KPIS_DAILY = Mart(
    "kpis_daily",
    "vw_credit_kpis_daily",
    "Volume, approval, exposure, 90-day default and fraud for each day that has applications.",
    key=("application_date",),
    group_by=(
        "application_date",
        "year",
        "quarter",
        "month",
        "month_name",
        "week_of_year",
    ),
    dimensions=(CALENDAR,),
    columns=measure_expressions(
        "total_applications",
        "approved_applications",
        "rejected_applications",
        "approval_rate_pct",
        "rejection_rate_pct",
        "total_requested_amount",
        "total_approved_amount",
        "avg_requested_amount",
        "avg_approved_amount",
        "defaulted_approved_applications",
        "default_rate_90d_pct",
        "confirmed_fraud_cases",
        "fraud_rate_pct",
        "exposure_default_90d",
    ),
)

RISK_BAND_ANALYSIS = Mart(
    "risk_band_analysis",
    "vw_credit_risk_analysis",
    "Approval, default, fraud and exposure in each internal risk band.",
    key=("risk_band",),
    group_by=("risk_band",),
    dimensions=(CREDIT_PROFILE,),
    columns=measure_expressions(
        "total_applications",
        "approved_applications",
        "rejected_applications",
        "approval_rate_pct",
        "avg_credit_score",
        "avg_debt_to_income",
        "avg_credit_utilization",
        "total_requested_amount",
        "total_approved_amount",
        "defaulted_approved_applications",
        "default_rate_90d_pct",
        "exposure_default_90d",
        "confirmed_fraud_cases",
        "fraud_rate_pct",
    ),
)

FRAUD_MONITORING = Mart(
    "fraud_monitoring",
    "vw_fraud_monitoring",
    "Confirmed fraud and digital warning signals by day, state and channel.",
    key=("application_date", "uf", "channel"),
    group_by=("application_date", "uf", "region", "channel", "channel_group"),
    dimensions=(CALENDAR, LOCATION, CHANNEL, DIGITAL_RISK),
    columns=measure_expressions(
        "total_applications",
        "confirmed_fraud_cases",
        "fraud_rate_pct",
        "unverified_phone_cases",
        "inconsistent_document_cases",
        "avg_ip_risk_score",
        "max_ip_risk_score",
        "avg_digital_behavior_score",
        "requested_amount_confirmed_fraud",
        "approved_exposure_confirmed_fraud",
    ),
)

# The 36 model features. The internal score and risk band are excluded because they are model outputs.
FEATURES = (
    "uf",
    "region",
    "channel",
    "channel_group",
    *fields_between("age", "credit_history_months"),
    *CREDIT_PROFILE_FIELDS,
    *REQUEST_FIELDS,
    *AFFORDABILITY_RATIOS,
    *DIGITAL_SIGNALS,
)

# Prefix the decision and outcome columns so they are not mistaken for features.
TRAINING_LABELS = {
    "selection_approved": "approved",
    "target_default_90d": "default_90d",
    "target_fraud_confirmed": "fraud_confirmed",
}
_ELIGIBILITY = {
    "eligible_default_model": ELIGIBLE_FOR_DEFAULT_MODEL,
    "eligible_fraud_model": ELIGIBLE_FOR_FRAUD_MODEL,
}

# Only known once an application has been decided.
_POST_DECISION_COLUMNS = ("approved_amount", "interest_rate_monthly", *DECISION_FLAGS)

TRAINING_DATASET = Mart(
    "model_training_dataset",
    "vw_model_training_dataset",
    "Pre-decision features, targets and eligibility flags for the default and fraud models.",
    key=("application_id",),
    columns={
        **_passthrough_columns("application_id", "application_date", *FEATURES),
        **TRAINING_LABELS,
        **_ELIGIBILITY,
    },
)

AGGREGATE_MARTS = (KPIS_DAILY, RISK_BAND_ANALYSIS, FRAUD_MONITORING)
MARTS = (APPLICATION_360, *AGGREGATE_MARTS, TRAINING_DATASET)


def join_dimensions(
    fact_df: DataFrame,
    star_tables: Tables,
    dimensions: Sequence[Dimension] = JOIN_ORDER,
    how: str = "inner",
) -> DataFrame:
    """Join the given dimensions to the fact table. An inner join drops orphan rows.

    Each shuffle includes all previously joined columns, so non-broadcast dimensions are joined first,
    starting with the narrowest.
    """
    lookups = [
        (star_tables[dimension.table], [dimension.key]) for dimension in dimensions
    ]
    lookups.sort(
        key=lambda lookup: (will_be_broadcast(lookup[0]), len(lookup[0].columns))
    )
    return lookup_join_all(fact_df, lookups, how, spread_by="application_key")


def drop_orphans(
    fact_df: DataFrame, star_tables: Tables, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the fact rows that match every given dimension, without adding dimension columns."""
    matched_df = fact_df
    for dimension in dimensions:
        matched_df = filter_existing_keys(
            matched_df,
            star_tables[dimension.table],
            dimension.key,
            spread_by="application_key",
            source=fact_df,
        )
    return matched_df


def build_application_view(
    star_tables: Tables, dimensions: Collection[Dimension] = JOIN_ORDER
) -> DataFrame:
    """Build the denormalized application view that the other marts read from.

    Only applications whose six foreign keys all match are included. Passing fewer ``dimensions`` returns
    the same rows but avoids joining in the other dimensions' columns.
    """
    unused_dimensions = [
        dimension for dimension in JOIN_ORDER if dimension not in dimensions
    ]
    excluded_exprs = {
        column
        for dimension in unused_dimensions
        for column in dimension.identity + dimension.attributes
    }
    if CUSTOMER in unused_dimensions:
        excluded_exprs |= set(AFFORDABILITY_RATIOS.values())
    joined_dimensions = [
        dimension for dimension in JOIN_ORDER if dimension in dimensions
    ]
    joined_df = join_dimensions(
        drop_orphans(star_tables[FACT], star_tables, unused_dimensions),
        star_tables,
        joined_dimensions,
    )
    return joined_df.select(
        to_aliased_columns(
            {
                name: expression
                for name, expression in APPLICATION_360.columns.items()
                if expression not in excluded_exprs
            }
        )
    )


def find_leakage_columns(columns: Iterable[str]) -> list[str]:
    """Return the post-decision columns in ``columns``, which would leak the decision to a model."""
    return [column for column in columns if column in _POST_DECISION_COLUMNS]


def build_training_dataset(
    applications_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns`` followed by the training columns from denormalized applications.

    Raises ``GateError`` if the result contains post-decision columns.
    """
    training_df = applications_df.select(
        *extra_columns, *to_aliased_columns(TRAINING_DATASET.columns)
    )
    if leakage_columns := find_leakage_columns(training_df.columns):
        raise GateError(
            f"the training dataset holds post-decision columns: {leakage_columns}"
        )
    return training_df


def build_point_in_time_dataset(staged_df: DataFrame) -> DataFrame:
    """Build the training dataset with customer attributes as of each application.

    The star schema stores only a customer's latest attributes, which would leak future data into older applications.
    """
    derived_columns = {
        "region": REGION,
        "channel_group": CHANNEL_GROUP,
        **AFFORDABILITY_RATIOS,
    }
    return build_training_dataset(
        staged_df.select("*", *to_aliased_columns(derived_columns))
    )


def compute_class_balance(applications_df: DataFrame) -> DataFrame:
    """Count the training rows for each combination of decision, targets and eligibility."""
    counts_df = applications_df.groupBy(
        to_aliased_columns(TRAINING_LABELS | _ELIGIBILITY)
    ).agg(count("*").alias("rows"))
    return counts_df.orderBy(*map(desc_nulls_first, TRAINING_LABELS))
