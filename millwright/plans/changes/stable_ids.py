"""Incrementally load the reason dimension and the purchase catalogs with stable surrogate keys."""

from __future__ import annotations

from itertools import dropwhile

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from millwright.operators.numbering import build_new_dimension_rows
from millwright.plans.purchases.catalogs import with_terms
from millwright.plans.purchases.texts import (
    TEXT_COLUMNS,
    per_kind,
    read_lines,
    unpivot_texts,
)
from millwright.plans.reschedules.history import (
    global_sort_keys,
    filter_maintenance_rows,
)
from millwright.plans.reschedules.star import (
    REASON_ID,
    REASON_TEXT,
    get_first_occurrences,
    get_resolved_reschedules,
)
from millwright.sources.batch_table import BatchTable
from millwright.sources.schemas import (
    INT,
    LONG,
    ORDER_HISTORY,
    REASON_DIMENSION,
    TEXT,
    Table,
)
from millwright.sources.store import Location, read_table
from millwright.workspace import new_scratch_folder, stage, staging_scope

APPEND_ONLY_DIMENSION = Table(
    "reschedule_reasons", **REASON_DIMENSION.types, load_year=INT
)
LOADED_YEARS = Table("loaded_years", load_year=INT, n_rows=LONG, fingerprint=LONG)
INCREMENTAL_CATALOGS = Table(
    "purchase_catalogs",
    catalog_name=TEXT,
    term_id=LONG,
    term=TEXT,
    load_year=INT,
    request_year=INT,
    n_lines=LONG,
)


class AppendOnlyDimension:
    """An append-only reason dimension stored in a folder, with the row count and fingerprint of each loaded year."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = BatchTable(spark, folder, APPEND_ONLY_DIMENSION)
        self.loaded_years = BatchTable(spark, folder, LOADED_YEARS, key=["load_year"])

    def load(self, history: DataFrame, year: int) -> None:
        """Append the reasons in ``history`` that are not stored yet."""
        with staging_scope(history.sparkSession):
            first_occurrences = get_first_occurrences(
                get_resolved_reschedules(filter_maintenance_rows(history))
            )
            new_rows = build_new_dimension_rows(
                self.table.read(),
                first_occurrences,
                REASON_TEXT,
                REASON_ID,
                global_sort_keys(),
            )
            self.table.write(
                self.table.next_batch(), new_rows.withColumn("load_year", F.lit(year))
            )

    def catch_up(self, history: DataFrame) -> None:
        """Load the earliest new or changed year and every year after it."""
        year = F.year("recorded_at")
        agg_exprs = [
            F.count("*").alias("n_rows"),
            F.bit_xor(F.xxhash64(*history.columns)).alias("fingerprint"),
        ]
        with staging_scope(history.sparkSession):
            fingerprints = stage(
                history.groupBy(year.alias("load_year")).agg(*agg_exprs)
            )
            stored_fingerprints = self.loaded_years.read().collect()
            pending_years = list(
                dropwhile(
                    lambda row: row in stored_fingerprints,
                    sorted(fingerprints.collect()),
                )
            )
            for row in pending_years:
                self.load(history.filter(year <= row.load_year), row.load_year)
            if pending_years:
                self.loaded_years.write(self.loaded_years.next_batch(), fingerprints)


class IncrementalCatalogs:
    """Both purchase catalogs, stored in one table so that each load updates them atomically.

    Each term has one row per request year, so rerunning a load overwrites only that year's counts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = BatchTable(
            spark,
            folder,
            INCREMENTAL_CATALOGS,
            key=["catalog_name", "term", "request_year"],
        )

    def load(self, year: int | None, term_counts: DataFrame) -> None:
        """Upsert one year of :func:`count_lines_per_term` output, inserting new terms and updating changed counts."""
        load_year = F.lit(year).cast("int")
        stored_line_count = F.sum(
            F.when(F.col("request_year").eqNullSafe(load_year), F.col("n_lines"))
        )
        stored_terms = self._terms().agg(stored_line_count.alias("stored_lines"))
        # A window partition holds at most one catalog's terms. Stored terms sort first and keep their consecutive ids.
        catalog_window = Window.partitionBy("catalog_name").orderBy(
            F.asc_nulls_last("term_id"), "term"
        )
        merged = stored_terms.join(
            term_counts.drop("load_year"), ["catalog_name", "term"], "full"
        ).withColumns(
            {
                "term_id": F.row_number().over(catalog_window),
                "load_year": F.nvl2("term_id", "load_year", load_year),
                "request_year": load_year,
                "n_lines": F.zeroifnull("n_lines"),
            }
        )
        self.table.write(
            self.table.next_batch(),
            merged.filter("n_lines != zeroifnull(stored_lines)"),
        )

    def read(self) -> DataFrame:
        """Return each term with its id, the year of the load that added it, and its line count across all loads."""
        return self._terms().agg(F.sum("n_lines").alias("n_lines"))

    def _terms(self) -> GroupedData:
        return self.table.read().groupBy("catalog_name", "term_id", "term", "load_year")


def count_lines_per_term(lines: DataFrame) -> DataFrame:
    """Count distinct ``lines`` per catalog, term and request year."""
    text_counts = (
        unpivot_texts(lines)
        .groupBy("kind", "raw_text", F.year("requested_at").alias("load_year"))
        .count()
    )
    return (
        with_terms(text_counts)
        .filter("term IS NOT NULL")
        .groupBy(
            per_kind(lambda kind: kind.catalog.name).alias("catalog_name"),
            "term",
            "load_year",
        )
        .agg(F.sum("count").alias("n_lines"))
    )


def reason_dimension_upsert(
    spark: SparkSession, source: Location, destination: str | None = None
) -> DataFrame:
    """Run one load per ``recorded_at`` year, using the history as of year end, and return the stored dimension.

    If a year has gained rows since a previous run, that year and all later years are reloaded.
    """
    dimension = AppendOnlyDimension(spark, destination or new_scratch_folder(spark))
    dimension.catch_up(read_table(spark, source, ORDER_HISTORY))
    return dimension.table.read()


def purchase_catalog_upsert(
    spark: SparkSession, source: Location, destination: str | None = None
) -> DataFrame:
    """Run one load per request year and a final load for undated lines, and return the stored catalogs.

    Subsequent runs pick up newly arrived lines for any year.
    """
    catalogs = IncrementalCatalogs(spark, destination or new_scratch_folder(spark))
    with staging_scope(spark):
        term_counts = stage(
            count_lines_per_term(
                read_lines(spark, source, "requested_at", *TEXT_COLUMNS)
            )
        )
        years = [
            year for (year,) in term_counts.select("load_year").distinct().collect()
        ]
        for year in sorted(years, key=lambda year: (year is None, year)):
            catalogs.load(year, term_counts.filter(F.col("load_year").eqNullSafe(year)))
    return catalogs.read()
