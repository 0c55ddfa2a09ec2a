"""Table names and explicit schemas. Reads never rely on schema inference."""

from collections.abc import Iterable, Mapping

from loanloom.schema.fields import FIELDS_BY_NAME, FIELD_NAMES
from loanloom.schema.star import (
    CALENDAR,
    CHANNEL,
    CREDIT_PROFILE,
    CUSTOMER,
    DIGITAL_RISK,
    DIMENSION_KEYS,
    FACT,
    FACT_VALUES,
    LOCATION,
)

CSV_ARCHIVE = "application_csv"
RAW = "raw_applications"
STAGING = "staged_applications"
QUARANTINE = "rejected_applications"
OUTCOME_EVENTS = "outcome_events"
AUDIT = "batch_control"


def _stored_types(names: Iterable[str]) -> dict[str, str]:
    return {name: FIELDS_BY_NAME[name].stored_type for name in names}


COLUMNS: dict[str, dict[str, str]] = {
    CSV_ARCHIVE: {
        "source_file": "string",
        "record_no": "bigint",
        "record_text": "string",
    },
    RAW: {
        **dict.fromkeys(FIELD_NAMES, "string"),
        "source_file": "string",
        "ingested_at": "timestamp_ntz",
        "batch_id": "string",
    },
    STAGING: {
        "staging_record_id": "bigint",
        **_stored_types(FIELD_NAMES),
        "source_file": "string",
        "raw_ingested_at": "timestamp_ntz",
        "staging_loaded_at": "timestamp_ntz",
    },
    OUTCOME_EVENTS: {
        "event_id": "bigint",
        "application_id": "string",
        "outcome_type": "string",
        "outcome_value": "boolean",
        "reported_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    AUDIT: {
        "batch_id": "string",
        "pipeline_name": "string",
        "source_file": "string",
        "started_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
        "status": "string",
        "raw_rows": "bigint",
        "valid_rows": "bigint",
        "rejected_rows": "bigint",
        "error_message": "string",
        "load_type": "string",
        "fact_rows": "bigint",
        "created_by": "string",
    },
    FACT: {
        "application_key": "bigint",
        "application_id": "string",
        **dict.fromkeys(DIMENSION_KEYS, "bigint"),
        **_stored_types(FACT_VALUES),
    },
    CUSTOMER.table: {
        CUSTOMER.key: "bigint",
        **_stored_types(CUSTOMER.identity + CUSTOMER.attributes),
    },
    CREDIT_PROFILE.table: {
        CREDIT_PROFILE.key: "bigint",
        **_stored_types(CREDIT_PROFILE.identity),
    },
    DIGITAL_RISK.table: {
        DIGITAL_RISK.key: "bigint",
        **_stored_types(DIGITAL_RISK.identity),
    },
    LOCATION.table: {
        LOCATION.key: "bigint",
        "uf": "string",
        "region": "string",
        "country": "string",
    },
    CHANNEL.table: {
        CHANNEL.key: "bigint",
        "channel": "string",
        "channel_group": "string",
    },
    CALENDAR.table: {
        CALENDAR.key: "bigint",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "week_of_year": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
}

# The quarantine table exists only in a warehouse, and can be referenced by name before its first load.
QUARANTINE_COLUMNS = {
    "rejection_id": "bigint",
    **dict.fromkeys(
        (
            "application_id",
            "customer_id",
            "raw_record",
            "rejection_reason",
            "source_file",
        ),
        "string",
    ),
    **dict.fromkeys(("raw_ingested_at", "rejected_at"), "timestamp_ntz"),
    "batch_id": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
