"""Ingest text dumps of the work-order history and quarantine malformed lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.lookup import skew_join
from millwright.sources.batch_table import BatchTable
from millwright.sources.dump import LOADED, parse_dump, read_dump_files
from millwright.sources.schemas import HISTORY_DUMP, LONG, PLAN_FIELDS, TEXT, Table
from millwright.sources.store import Location, read_table
from millwright.workspace import new_scratch_folder, stage, staging_scope

logger = logging.getLogger(__name__)

DUMP_LAYOUT = Table("dump_line", **PLAN_FIELDS)
INGESTED_HISTORY = Table(
    "dumped_history", dump_line_id=LONG, file_name=TEXT, **PLAN_FIELDS
)
QUARANTINED_LINES = Table("quarantined_lines", **HISTORY_DUMP.types, outcome=TEXT)
FILE_COUNTS = Table("file_counts", file_name=TEXT, outcome=TEXT, n_lines=LONG)


class DumpLandingZone:
    """A folder that stores parsed rows, quarantined lines, and line counts per file and outcome.

    Files are identified by name and never partially ingested. Each table skips the files it already contains, so
    ingestion is idempotent, and the next run completes a load that was interrupted between table writes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.rows = BatchTable(spark, folder, INGESTED_HISTORY)
        self.quarantine = BatchTable(spark, folder, QUARANTINED_LINES)
        self.counts = BatchTable(spark, folder, FILE_COUNTS)

    def ingest(self, lines: DataFrame) -> DataFrame:
        """Ingest the ``lines`` from new files, and return their counts per file and outcome."""
        parsed = stage(parse_dump(_filter_new_files(lines, self.counts), DUMP_LAYOUT))
        outputs = {
            self.rows: parsed.filter(F.col("outcome") == LOADED),
            self.quarantine: parsed.filter(F.col("outcome") != LOADED),
            self.counts: parsed.groupBy("file_name", "outcome").agg(
                F.count("*").alias("n_lines")
            ),
        }
        batch = (self.rows.last_batch() or 0) + 1
        for table, df in outputs.items():
            table.write(batch, _filter_new_files(df, table))
        logger.info(
            "dump batch %d loaded; its counts per file and outcome are in %s",
            batch,
            self.counts.path,
        )
        return self.counts.written_in(batch)

    def next_line_id(self) -> int:
        """Return the next id after the highest loaded or quarantined line id."""
        max_line_id = self.read().agg(F.max("dump_line_id")).first()[0]
        return 0 if max_line_id is None else max_line_id + 1

    def read(self) -> DataFrame:
        """Return every loaded or quarantined line with its outcome and, if loaded, its parsed values."""
        loaded = self.rows.read().withColumn("outcome", F.lit(LOADED))
        lines = loaded.unionByName(self.quarantine.read(), allowMissingColumns=True)
        return lines.select("dump_line_id", "outcome", *DUMP_LAYOUT.columns)


def history_dump_ingest(
    spark: SparkSession,
    source: Location,
    destination: str | None = None,
    text_folder: str | None = None,
) -> DataFrame:
    """Ingest dump lines from ``text_folder`` if given, otherwise from ``source``, and return every line's outcome."""
    landing_zone = DumpLandingZone(spark, destination or new_scratch_folder(spark))
    with staging_scope(spark):
        if text_folder:
            landing_zone.ingest(
                read_dump_files(spark, text_folder, landing_zone.next_line_id())
            )
        else:
            landing_zone.ingest(read_table(spark, source, HISTORY_DUMP))
    return landing_zone.read()


def _filter_new_files(df: DataFrame, table: BatchTable) -> DataFrame:
    if table.last_batch() is None:
        return df
    return skew_join(
        df, stage(table.read().select("file_name").distinct()), "file_name", "left_anti"
    )
