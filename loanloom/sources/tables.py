"""Table lookup by name, path-based Parquet tables, and small tables built from literals."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanloom.schema.tables import to_ddl
from loanloom.sources.files import Files, literal_pattern


class Tables(Protocol):
    """Any object that maps a table name to a DataFrame: a warehouse, a snapshot, a transaction or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class StoredTable:
    """A table backed by a list of Parquet directories or files."""

    columns: dict[str, str]
    paths: list[str]

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            return literal_table(spark, self.columns)
        return spark.read.schema(to_ddl(self.columns)).parquet(
            *map(literal_pattern, self.paths)
        )

    def statement(self) -> str:
        """Return a SQL query equivalent to ``read``."""
        select_exprs = (
            f"CAST({name if self.paths else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        )
        return f"SELECT {', '.join(select_exprs)} " + (
            f"FROM parquet.`{self._pattern()}`" if self.paths else "WHERE false"
        )

    def _pattern(self) -> str:
        patterns = list(map(literal_pattern, self.paths))
        if len(patterns) == 1:
            return patterns[0]
        prefix = commonprefix(patterns).rpartition("/")[0] + "/"
        return (
            prefix
            + "{"
            + ",".join(pattern.removeprefix(prefix) for pattern in patterns)
            + "}"
        )

    def divide(
        self, spark: SparkSession, file_names: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Return the paths covering ``file_names`` and the remaining paths. Only flat directories are split by file."""
        matched_paths, unmatched_paths = [], []
        for path in self.paths:
            data_files = [
                file
                for file in Files(spark, path).sizes_below(path)
                if not file.startswith(("_", "."))
            ]
            unmatched_files = [
                file for file in data_files if file.rpartition("/")[2] not in file_names
            ]
            if len(unmatched_files) == len(data_files):
                unmatched_paths.append(path)
            elif not unmatched_files or any("/" in file for file in data_files):
                matched_paths.append(path)
            else:
                matched_paths += [
                    f"{path}/{file}" for file in data_files if file in file_names
                ]
                unmatched_paths += [f"{path}/{file}" for file in unmatched_files]
        return matched_paths, unmatched_paths


def literal_table(
    spark: SparkSession,
    columns: Mapping[str, str],
    rows: Sequence[Mapping[str, Any]] = (),
) -> DataFrame:
    """Create a small or empty DataFrame whose size is known to the optimizer. Missing values become null."""
    arrow_table = pa.table({name: [row.get(name) for row in rows] for name in columns})
    return spark.createDataFrame(arrow_table, to_ddl(columns)).coalesce(1)
