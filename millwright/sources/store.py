"""The table storage interface and its default Parquet implementation."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.footers import count_from_footers
from millwright.sources.releases import ReleaseStore
from millwright.sources.schemas import Table
from millwright.workspace import is_folder, new_scratch_folder, list_subfolders

logger = logging.getLogger(__name__)


@runtime_checkable
class Store(Protocol):
    """Interface for a job's source and destination."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns, failing fast if any are missing."""

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables from one snapshot, so dimensions and facts stay consistent during concurrent loads."""

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Atomically replace all the given tables and return their new row counts."""


class ParquetStore:
    """A store of Parquet tables, each named ``<name>.parquet``.

    External tables are stored directly under the root folder, as a file or a folder of files. Tables replaced by a
    job are written to ``releases/<number>-<id>/`` and read from the latest published release that contains them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._releases = ReleaseStore(spark, f"{self.path}/releases")
        self._written: dict[str, Table] = {}

    def location(self, table: Table) -> str:
        """Return the current path of ``table``."""
        return self._locations(table)[0]

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns, failing fast if any are missing."""
        return self.read_together(table)[0]

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables from one snapshot. The DataFrames remain valid if the tables are later replaced."""
        dfs = []
        for table, location in zip(tables, self._locations(*tables)):
            if self._written.get(location) is not table:
                table.require_columns(self.spark.read.parquet(location).columns)
            dfs.append(self.spark.read.schema(table.schema).parquet(location))
        return dfs

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Atomically replace all the given tables and return their new row counts.

        Each table is written once, in the given order, and all are then published in a single release.
        """
        conformed_dfs = {table: table.conform(df) for table, df in table_dfs.items()}
        row_counts = {}
        with self._releases.next() as release:
            for table, df in conformed_dfs.items():
                location = _table_path(release.folder, table)
                df.write.parquet(location)
                self._written[location] = table
                row_counts[table] = count_from_footers(
                    self.spark, location, table.schema
                )[0]
        for table, row_count in row_counts.items():
            logger.info("%s: %d rows loaded", table.name, row_count)
        return row_counts

    def released_tables(self) -> dict[str, list[str]]:
        """Map each release folder to the names of its current tables. A release with none is no longer needed."""
        tables_by_release, seen = {}, set()
        for release in self._releases.published():
            names = {
                name.removesuffix(".parquet")
                for name in list_subfolders(self.spark, release.folder)
            }
            tables_by_release[release.folder], seen = sorted(names - seen), seen | names
        return tables_by_release

    def _locations(self, *tables: Table) -> list[str]:
        release_folders = [release.folder for release in self._releases.published()]

        def resolve_latest_path(table: Table) -> str:
            candidates = (_table_path(folder, table) for folder in release_folders)
            return next(
                (path for path in candidates if is_folder(self.spark, path)),
                _table_path(self.path, table),
            )

        return [resolve_latest_path(table) for table in tables]


Location = str | Store


def open_store(spark: SparkSession, location: Location | None) -> Store:
    """Return the store for ``location``. A path opens a Parquet store, and ``None`` uses a new scratch folder."""
    if location is None:
        location = new_scratch_folder(spark)
    return location if isinstance(location, Store) else ParquetStore(spark, location)


def read_table(spark: SparkSession, source: Location, table: Table) -> DataFrame:
    """Read a table from ``source`` with its declared schema."""
    return open_store(spark, source).read(table)


def _table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"
