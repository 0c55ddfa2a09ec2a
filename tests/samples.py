"""Helpers for building small test datasets. All applications are synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loanloom.schema.fields import FIELD_NAMES
from loanloom.schema.tables import COLUMNS
from loanloom.sources.tables import literal_table

_VALID_RECORD = (
    "A1,C1,2024-12-30,SP,web,30,F,superior,clt,24,4000.00,36,casado,1,alugado,60,3,1,2,2,0.400,0,1.50,300.00,"
    "1000.00,consumo,12,100.00,0.100,70.00,12,48,true,true,10.00,700,B,true,1000.00,0.0250,false,false"
)
VALID_ROW = dict(zip(FIELD_NAMES, _VALID_RECORD.split(","), strict=True))


def application(application_id: str | None, **changes: object) -> dict:
    """Build a valid application row with raw and staging lineage columns, overridden by ``changes``."""
    timestamps = dict.fromkeys(
        ("ingested_at", "raw_ingested_at", "staging_loaded_at"), "2025-01-05 08:00:00"
    )
    return {
        **VALID_ROW,
        **timestamps,
        "source_file": "a.csv",
        "batch_id": "b1",
        "application_id": application_id,
        **changes,
    }


def make_event(
    event_id: int,
    application_id: str | None,
    value: bool | None,
    reported_at: str | None,
    **changes,
) -> dict:
    return {
        "event_id": event_id,
        "application_id": application_id,
        "outcome_type": "default_90d",
        "outcome_value": value,
        "reported_at": reported_at,
        "received_at": "2026-01-01",
        **changes,
    }


def make_df(
    spark: SparkSession, schema: str | Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame, casting values from strings. ``schema`` is a table name or a column-to-type mapping."""
    schema = COLUMNS[schema] if isinstance(schema, str) else schema
    string_rows = [
        {name: str(value) for name, value in row.items() if value is not None}
        for row in rows
    ]
    df = literal_table(spark, dict.fromkeys(schema, "string"), string_rows)
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as a sorted list of tuples, or of scalars if a single column is requested."""
    rows = sorted(
        map(tuple, df.selectExpr(*columns or ["*"]).collect()), key=_nulls_first
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def csv_record(application_id: str, **changes: str) -> str:
    """Build a CSV record. Values are written verbatim, so the caller is responsible for quoting."""
    return ",".join({**VALID_ROW, "application_id": application_id, **changes}.values())


def write_csv(path: Path, records: Iterable[str], line_terminator: str = "\n") -> str:
    """Write a CSV file with a header and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            record + line_terminator for record in [",".join(FIELD_NAMES), *records]
        ).encode()
    )
    return str(path.parent)
