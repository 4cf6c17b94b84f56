"""Export the four warehouse tables as files for bulk loading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.plans.loading.refresh import extract_history, extract_purchase_texts
from millwright.plans.purchases.catalogs import build_catalogs, count_terms
from millwright.plans.reschedules.star import build_star
from millwright.sources.bulk_files import LINES_PER_FILE, BulkExport
from millwright.sources.schemas import ORDER_LOOKUP, RESCHEDULE_FACTS, Table
from millwright.sources.store import Location, open_store
from millwright.workspace import new_scratch_folder, stage, staging_scope


def warehouse_bulk_export(
    spark: SparkSession,
    source: Location,
    destination: str | None = None,
    lines_per_file: int = LINES_PER_FILE,
) -> DataFrame:
    """Export the star schema and both catalogs as tab-separated files, and return the exported lines.

    All four tables come from one load and atomically replace the previous export, which stays current if the run fails.
    """
    source_store = open_store(spark, source)
    export = BulkExport(spark, destination or new_scratch_folder(spark), lines_per_file)
    with staging_scope(spark):
        history = extract_history(source_store)
        order_lookup = source_store.read(ORDER_LOOKUP)
        purchases = extract_purchase_texts(source_store)
        exported_tables = export.replace(
            build_star(history).tables(order_lookup)
            | build_catalogs(stage(count_terms(purchases)))
        )
    return reduce(
        DataFrame.union,
        map(_with_row_key, exported_tables, export.lines(*exported_tables)),
    )


def _with_row_key(table: Table, lines: DataFrame) -> DataFrame:
    fields = F.split("raw_line", "\t", 3)
    return lines.select(
        F.lit(table.name).alias("table_name"),
        fields[0].cast("long").alias("row_id"),
        (fields[1] if table is RESCHEDULE_FACTS else F.lit(0))
        .cast("long")
        .alias("n_reprogramacion"),
        "raw_line",
    )
