"""The star schema: a fact table with one row per application, and six dimensions."""

from dataclasses import dataclass

from loanloom.schema.fields import (
    CREDIT_PROFILE_FIELDS,
    CUSTOMER_ATTRIBUTES,
    DIGITAL_SIGNALS,
    LOAN_FIELDS,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate ``key``, natural key (``identity``) and descriptive ``attributes``."""

    table: str
    key: str
    identity: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.identity, *self.attributes)


CUSTOMER = Dimension(
    "dim_customer", "customer_key", ("customer_id",), CUSTOMER_ATTRIBUTES
)
LOCATION = Dimension("dim_location", "location_key", ("uf",), ("region", "country"))
CHANNEL = Dimension("dim_channel", "channel_key", ("channel",), ("channel_group",))
CREDIT_PROFILE = Dimension(
    "dim_credit_profile", "credit_profile_key", CREDIT_PROFILE_FIELDS
)
DIGITAL_RISK = Dimension("dim_digital_risk", "digital_risk_key", DIGITAL_SIGNALS)
CALENDAR = Dimension(
    "dim_date",
    "date_key",
    ("full_date",),
    (
        "day",
        "month",
        "month_name",
        "quarter",
        "year",
        "week_of_year",
        "day_of_week",
        "day_name",
        "is_weekend",
    ),
)

DIMENSIONS = (CUSTOMER, LOCATION, CHANNEL, CREDIT_PROFILE, DIGITAL_RISK, CALENDAR)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

# Join the small dimensions first, so that those joins run in the same stage as the scan.
JOIN_ORDER = (CALENDAR, LOCATION, CHANNEL, CREDIT_PROFILE, DIGITAL_RISK, CUSTOMER)

# Sort order for a customer's staged rows. The latest row provides the customer's current attributes.
CUSTOMER_RECENCY = ("application_date", "staging_loaded_at", "application_id")

FACT = "fact_applications"
FACT_VALUES = ("application_date", *LOAN_FIELDS)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT)
