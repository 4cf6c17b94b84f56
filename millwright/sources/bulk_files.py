"""Export tables as text files for a database bulk loader, for volumes too large for row inserts."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.dialects import POSTGRESQL, quoted_text
from millwright.sources.dump import decode_lines, encode_lines
from millwright.sources.releases import ReleaseStore
from millwright.sources.schemas import Catalog, Table
from millwright.workspace import write_file

logger = logging.getLogger(__name__)

LINES_PER_FILE = 5_000_000


class BulkExport:
    """A versioned export folder in which each new release fully replaces the previous one.

    A release contains a folder of tab-separated files per table, ``manifest.json`` with each table's columns, line count
    and files, and ``load.sql``, a psql script that reloads the tables in one transaction when run from the release folder.
    """

    def __init__(
        self, spark: SparkSession, path: str, lines_per_file: int = LINES_PER_FILE
    ) -> None:
        self.spark = spark
        self.lines_per_file = lines_per_file
        self._releases = ReleaseStore(spark, path)

    def location(self) -> str:
        """Return the folder of the latest published export."""
        for release in self._releases.published():
            return release.folder
        raise FileNotFoundError(f"{self._releases.path} holds no finished export")

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Publish an export of exactly these tables, to be loaded in the given order, and return their line counts."""
        lines = {table: encode_lines(df, table) for table, df in table_dfs.items()}
        with self._releases.next() as release:
            entries = {
                table: self._write(release.folder, table, lines[table])
                for table in table_dfs
            }
            manifest = json.dumps(
                {table.name: entry for table, entry in entries.items()}, indent=2
            )
            write_file(self.spark, f"{release.folder}/manifest.json", manifest.encode())
            script = build_load_script(
                {table: entry["files"] for table, entry in entries.items()}
            )
            write_file(self.spark, f"{release.folder}/load.sql", script.encode())
        for table, entry in entries.items():
            logger.info(
                "%s (%s): %d lines in %s",
                table.name,
                ", ".join(table.columns),
                entry["lines"],
                release.folder,
            )
        return {table: entry["lines"] for table, entry in entries.items()}

    def lines(self, *tables: Table) -> list[DataFrame]:
        """Read each table's ``raw_line`` values, without line terminators, from the same export."""
        folder = self.location()
        return [self._lines(folder, table) for table in tables]

    def read(self, table: Table) -> DataFrame:
        """Read and decode a table's exported files."""
        return self.read_together(table)[0]

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read and decode several tables from the same export."""
        return list(map(decode_lines, self.lines(*tables), tables))

    def _write(self, folder: str, table: Table, lines: DataFrame) -> dict:
        writer = lines.write.option("maxRecordsPerFile", self.lines_per_file)
        writer.text(f"{folder}/{table.name}", compression="none", lineSep="\n")
        written = self._lines(folder, table)
        files = sorted(
            f"{table.name}/{path.rpartition('/')[2]}" for path in written.inputFiles()
        )
        return {"columns": table.columns, "lines": written.count(), "files": files}

    def _lines(self, folder: str, table: Table) -> DataFrame:
        return self.spark.read.text(f"{folder}/{table.name}", lineSep="\n").toDF(
            "raw_line"
        )


def build_load_script(files: Mapping[Table, list[str]]) -> str:
    """Build a psql script that truncates the tables, loads ``files``, and restarts each identity after its max id."""
    script = ["\\set ON_ERROR_STOP on", "\\encoding UTF8", "BEGIN;"]
    script.append(
        f"TRUNCATE {', '.join(table.name for table in files)} RESTART IDENTITY;"
    )
    for table, paths in files.items():
        script += [
            f"\\copy {table.name} ({', '.join(table.columns)}) FROM {quoted_text(path)}"
            for path in paths
        ]
        if isinstance(table, Catalog):
            next_id = (
                f"(SELECT COALESCE(MAX({table.id_column}), 0) + 1 FROM {table.name})"
            )
            quoted_names = {
                "table_text": quoted_text(table.name),
                "column_text": quoted_text(table.id_column),
            }
            script.append(
                POSTGRESQL.restart_identity.format(next_id=next_id, **quoted_names)
                + ";"
            )
    return "\n".join([*script, "COMMIT;", ""])
