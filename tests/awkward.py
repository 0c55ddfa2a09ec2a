"""Generate edge-case variants of the sample tables with extra nulls, duplicate rows and skewed keys."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from loanloom.schema.fields import DIGITAL_SIGNALS, fields_between
from loanloom.schema.star import FACT
from loanloom.schema.tables import AUDIT, COLUMNS, OUTCOME_EVENTS, RAW, STAGING

# Column groups to skew in each table: about a third of the rows get the same values.
_SKEWED_COLUMNS = {
    RAW: [["application_id"], ["customer_id"], ["batch_id"]],
    STAGING: [["customer_id"], DIGITAL_SIGNALS],
    FACT: [["customer_key"], ["digital_risk_key"], ["application_id"]],
    AUDIT: [["pipeline_name"]],
}
_NULLABLE = {
    *fields_between("age", "fraud_confirmed"),
    "ingested_at",
    "region",
    "raw_rows",
    "fact_rows",
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    rng = np.random.default_rng(11)
    for name in COLUMNS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        indices = np.arange(table.num_rows)
        columns = dict(zip(table.column_names, table.columns))
        for group in _SKEWED_COLUMNS.get(name, []):
            skewed_indices = np.where(
                rng.random(len(indices)) < 1 / 3, indices[-1], indices
            )
            columns |= {
                column: columns[column].take(skewed_indices) for column in group
            }
        for column in sorted(_NULLABLE.intersection(columns)):
            null_mask = rng.random(len(indices)) < (0.004 if name == RAW else 0.04)
            columns[column] = pc.if_else(null_mask, None, columns[column])
        if name in (RAW, OUTCOME_EVENTS):
            indices = np.concatenate(
                [
                    indices,
                    rng.choice(indices, len(indices) // 20),
                    np.full(len(indices) // 3, indices[7]),
                ]
            )
        pq.write_table(
            pa.table(columns).take(rng.permutation(indices)),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    for name in COLUMNS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
