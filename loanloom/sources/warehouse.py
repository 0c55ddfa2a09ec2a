"""Atomic multi-table transactions over plain Parquet.

A job writes new directories, then commits by adding a manifest under ``listings/`` with the Parquet paths of every
table. The manifest with the highest version is current. Nothing is overwritten or deleted, so a failed job
leaves the tables unchanged. A commit is rejected if another job has concurrently changed a table that it modifies.
"""

import json
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import ConcurrentWriteError, MissingTableError
from loanloom.schema.tables import COLUMNS, QUARANTINE, QUARANTINE_COLUMNS
from loanloom.sources.catalog import refresh_dependent_views
from loanloom.sources.files import Files
from loanloom.sources.scratch import scratch_path, temporary_tables
from loanloom.sources.tables import StoredTable

# Concurrent renames can overwrite each other on a local disk, so serialize commits from streams in the same process.
_commit_lock = threading.Lock()


@dataclass
class Snapshot:
    """The contents of one manifest: tables, each stream's last micro-batch, and dependent catalog views."""

    spark: SparkSession
    root: str
    tables: dict[str, StoredTable] = field(default_factory=dict)
    epochs: dict[str, dict] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.stored(name).read(self.spark)

    def stored(self, name: str) -> StoredTable:
        """Return a table's schema and paths. A declared table that was never written is empty."""
        declared_schemas = COLUMNS | {QUARANTINE: QUARANTINE_COLUMNS}
        if name not in self and name not in declared_schemas:
            raise MissingTableError(f"{self.root} has no table {name}")
        return self.tables.get(name) or StoredTable(declared_schemas[name], [])


class Transaction(Snapshot):
    """An uncommitted snapshot that sees its own writes. Each write returns its rows as read back from storage."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        self.drop(name)
        return self.append(name, df)

    def append(self, name: str, df: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        """Append ``df``. The ``notes`` columns are change metadata: returned, but excluded from the table schema."""
        columns = dict(df.drop(*notes).dtypes)
        table = self._with_columns(name, columns)
        output_dir = f"{self.root}/tables/{name}/{uuid4().hex}"
        df.write.parquet(output_dir)
        self.tables[name] = StoredTable(table.columns, [*table.paths, output_dir])
        return StoredTable(dict(df.dtypes), [output_dir]).read(self.spark)

    def share(self, name: str, source_table: StoredTable) -> DataFrame:
        """Append another table's files by reference. Files are immutable, so the tables remain independent."""
        table = self._with_columns(name, source_table.columns)
        self.tables[name] = StoredTable(
            table.columns, [*table.paths, *source_table.paths]
        )
        return source_table.read(self.spark)

    def adopt(self, source: Snapshot, *names: str) -> None:
        """Shallow-clone tables from ``source``. Their files are read in place and never modified."""
        self.tables |= {name: source.tables[name] for name in names}

    def drop(self, *names: str) -> None:
        """Drop the named tables if they exist, without deleting their files."""
        for name in names:
            self.tables.pop(name, None)

    def _with_columns(self, name: str, columns: dict[str, str]) -> StoredTable:
        table = self.tables.get(name, StoredTable(columns, []))
        if table.columns != columns:
            raise ValueError(f"{name} has the columns {table.columns}, not {columns}")
        return table


class Warehouse:
    """The tables under ``root``, as of the current manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = Files(spark, root)
        self.root = self._files.absolute(root)
        manifest_paths = self._files.matching(f"{self.root}/listings/*.json")
        self._number = max(
            (int(PurePosixPath(path).stem) for path in manifest_paths), default=0
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def __contains__(self, name: str) -> bool:
        return name in self.snapshot()

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self) -> Snapshot:
        return self._read(self._current_number())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it atomically unless the block raises. Scratch tables are deleted on exit."""
        base_snapshot = self.snapshot()
        transaction = Transaction(self.spark, self.root, dict(base_snapshot.tables))
        with temporary_tables(self.spark):
            yield transaction
        with _commit_lock:
            self._switch(base_snapshot, transaction)

    def start_from(self, source: Snapshot, *names: str) -> "Warehouse":
        """Shallow-clone the named tables that exist in ``source`` but not in this warehouse."""
        with self.transaction() as transaction:
            transaction.adopt(
                source,
                *(name for name in names if name in source and name not in transaction),
            )
        return self

    def unused_folders(self) -> list[str]:
        """List table directories not referenced by the current manifest, for a retention policy to expire.

        This includes the output of in-progress runs and directories that readers of older snapshots still need.
        """
        referenced_paths = {
            path for table in self.snapshot().tables.values() for path in table.paths
        }
        referenced_paths |= {path.rpartition("/")[0] for path in referenced_paths}
        return sorted(
            set(self._files.matching(self.root + "/{tables,runs/*/tables}/*/*"))
            - referenced_paths
        )

    def _switch(self, base_snapshot: Snapshot, transaction: Transaction) -> None:
        version = self._current_number()
        snapshot = self._read(version)
        changed_tables = {
            name
            for name in base_snapshot.tables | transaction.tables
            if base_snapshot.tables.get(name) != transaction.tables.get(name)
        }
        if any(
            snapshot.tables.get(name) != base_snapshot.tables.get(name)
            for name in changed_tables
        ):
            raise ConcurrentWriteError(
                f"another job changed one of {sorted(changed_tables)} in {self.root}"
            )
        snapshot.tables = {
            name: table
            for name, table in snapshot.tables.items()
            if name not in changed_tables
        }
        snapshot.tables |= {
            name: table
            for name, table in transaction.tables.items()
            if name in changed_tables
        }
        manifest = {
            "tables": {name: asdict(table) for name, table in snapshot.tables.items()},
            "epochs": snapshot.epochs | transaction.epochs,
            "views": snapshot.views | transaction.views,
        }
        temp_path = f"{self.root}/listings/{uuid4().hex}.draft"
        self._files.write_text(temp_path, json.dumps(manifest, indent=1))
        self._files.rename(temp_path, self._listing(version + 1))
        refresh_dependent_views(snapshot, changed_tables)

    def _current_number(self) -> int:
        version = self._number
        while self._files.exists(self._listing(version + 1)):
            version += 1
        self._number = version
        return version

    def _read(self, version: int) -> Snapshot:
        manifest = (
            json.loads(self._files.read_text(self._listing(version))) if version else {}
        )
        tables = {
            name: StoredTable(**table)
            for name, table in manifest.pop("tables", {}).items()
        }
        return Snapshot(self.spark, self.root, tables, **manifest)

    def _listing(self, version: int) -> str:
        return f"{self.root}/listings/{version:012d}.json"


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return a snapshot for reading a warehouse, or a plain directory with one ``<name>.parquet`` per table."""
    fs = Files(spark, str(location))
    root = fs.absolute(str(location))
    if fs.exists(f"{root}/listings"):
        return Warehouse(spark, root).snapshot()
    tables = {
        name: StoredTable(columns, [f"{root}/{name}.parquet"])
        for name, columns in COLUMNS.items()
    }
    return Snapshot(spark, root, tables)
