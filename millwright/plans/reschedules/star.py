"""The reschedule star schema: a reason dimension, and one numbered fact row per reschedule and order id."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.grouping import first_per_group
from millwright.operators.lookup import skew_join, long_tail_join
from millwright.operators.numbering import number_rows
from millwright.operators.sequencing import row_number, with_window_measures
from millwright.plans.reschedules.history import (
    global_sort_keys,
    start_sort_keys,
    filter_maintenance_rows,
    read_maintenance_rows,
)
from millwright.plans.reschedules.reasons import build_imputed_reschedules
from millwright.sources.footers import count_from_footers
from millwright.sources.schemas import (
    ORDER_LOOKUP,
    ORDER_PLANS,
    REASON_DIMENSION,
    RESCHEDULE_FACTS,
    Table,
)
from millwright.sources.store import Location, Store, open_store, read_table
from millwright.workspace import stage, new_staging_folder, staging_scope

logger = logging.getLogger(__name__)

REASON_ID, REASON_TEXT = REASON_DIMENSION.columns

# Reschedule columns that the star schema requires in addition to the reason.
FACT_SOURCE_COLUMNS = ("numero_otm", "fecha_inicio", "src_id")


@dataclass(frozen=True)
class StarReloadReport:
    """Row counts for one reload."""

    rows_extracted: int
    rows_without_reason: int
    reasons_loaded: int
    facts_loaded: int


@dataclass(frozen=True)
class StarSchema:
    """The parts of the star schema derived from the history alone: staged reschedules with reasons, and the dimension."""

    reschedules: DataFrame
    dimension: DataFrame
    rows_extracted: int
    rows_without_reason: int

    def tables(self, orders: DataFrame) -> dict[Table, DataFrame]:
        """Return the dimension followed by the fact table, with order ids from the ``orders`` lookup."""
        facts = build_facts(self.reschedules, self.dimension, orders)
        return {REASON_DIMENSION: self.dimension, RESCHEDULE_FACTS: facts}


def get_resolved_reschedules(df: DataFrame) -> DataFrame:
    """Return the reschedules that have a given or imputed reason."""
    return (
        build_imputed_reschedules(df, *FACT_SOURCE_COLUMNS)
        .filter("reason IS NOT NULL")
        .drop("origin")
    )


def get_first_occurrences(resolved: DataFrame) -> DataFrame:
    """Return the first reschedule for each distinct reason, with ``reason`` renamed to its warehouse column."""
    return first_per_group(resolved, ["reason"], global_sort_keys()).withColumnRenamed(
        "reason", REASON_TEXT
    )


def build_dimension(resolved: DataFrame) -> DataFrame:
    """Assign reason ids from 1 by first occurrence. Unknown orders are included, so a reason may have no facts."""
    numbered = number_rows(
        get_first_occurrences(resolved), REASON_ID, global_sort_keys()
    )
    return numbered.select(
        REASON_ID, REASON_TEXT, F.col("src_id").alias("first_src_id")
    )


def prepare_order_lookup(orders: DataFrame) -> DataFrame:
    """Return the order lookup with the history's join key. An order number may map to several ids."""
    return orders.select(F.col("otm_desc").alias("numero_otm"), "otm_id").filter(
        "numero_otm IS NOT NULL"
    )


def count_ids_per_order(orders: DataFrame) -> DataFrame:
    """Count the ids per known order number as ``n_ids``, which is also the number of facts per reschedule."""
    return (
        prepare_order_lookup(orders)
        .groupBy("numero_otm")
        .agg(F.count("*").alias("n_ids"))
    )


def with_order_ids(
    df: DataFrame,
    orders: DataFrame,
    keys_like: DataFrame | None = None,
    few_orders: bool = False,
) -> DataFrame:
    """Add ``otm_id`` with an inner join. Rows of unknown orders are dropped; rows of orders with several ids fan out.

    Set ``few_orders`` when ``df`` covers few orders, as a batch does, to prune the other lookup entries at the scan.
    """
    order_ids = prepare_order_lookup(orders)
    side_to_prune = "table" if few_orders else None
    return skew_join(
        df,
        order_ids,
        "numero_otm",
        "inner",
        keys_like=keys_like,
        repeated_keys=True,
        narrow=side_to_prune,
    )


def with_reason_ids(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Replace ``reason`` with its dimension id, or null if the reason is missing."""
    reason_ids = dimension.select(F.col(REASON_TEXT).alias("reason"), REASON_ID)
    return long_tail_join(df, reason_ids, ["reason"]).drop("reason")


def number_reschedules(reschedules: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the staged reschedules that have a reason, with the reason id and a 1-based row number per order."""
    resolved = reschedules.filter("reason IS NOT NULL")
    with_ids = with_reason_ids(resolved, dimension)
    numbered = with_window_measures(
        with_ids,
        ["numero_otm"],
        start_sort_keys(),
        same_rows=resolved,
        n_reprogramacion=row_number(),
    )
    return numbered.drop("src_id")


def build_facts(
    reschedules: DataFrame, dimension: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build fact rows from the staged reschedules that have a reason and a known order."""
    numbered = number_reschedules(reschedules, dimension)
    return with_order_ids(numbered, orders, keys_like=reschedules).select(
        *RESCHEDULE_FACTS.columns
    )


def with_reason_descriptions(
    facts: DataFrame, dimension: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Join the reason descriptions onto the facts."""
    return long_tail_join(facts, dimension, [REASON_ID], keys_like).select(
        *RESCHEDULE_FACTS.columns, REASON_TEXT
    )


def build_star(history: DataFrame) -> StarSchema:
    """Extract reschedules from the full ``history``, impute missing reasons, and build the reason dimension."""
    spark = history.sparkSession
    staging_folder = new_staging_folder(history.sparkSession)
    imputed = build_imputed_reschedules(
        filter_maintenance_rows(history), *FACT_SOURCE_COLUMNS
    ).drop("origin")
    flagged = stage(
        imputed.withColumn("has_reason", F.when(F.col("reason").isNotNull(), True)),
        staging_folder,
    )
    extracted_count, resolved_count = count_from_footers(
        spark, staging_folder, flagged.schema, "has_reason"
    )
    reschedules = flagged.drop("has_reason")
    dimension = build_dimension(reschedules.filter("reason IS NOT NULL"))
    return StarSchema(
        reschedules, dimension, extracted_count, extracted_count - resolved_count
    )


def reload_star(
    history: DataFrame, orders: DataFrame, destination: Store
) -> StarReloadReport:
    """Rebuild the star schema from the full ``history``, and replace the dimension and fact tables together."""
    with staging_scope(history.sparkSession):
        star = build_star(history)
        loaded_counts = destination.replace(star.tables(orders))
    report = StarReloadReport(
        star.rows_extracted, star.rows_without_reason, *loaded_counts.values()
    )
    logger.info("reschedules reloaded: %s", report)
    return report


def reason_dimension(spark: SparkSession, source: Location) -> DataFrame:
    """Return the reason dimension that a reload would write, with the row id of each reason's first occurrence."""
    return build_dimension(
        get_resolved_reschedules(read_maintenance_rows(spark, source))
    )


def reschedule_star_load(
    spark: SparkSession, source: Location, destination: Location | None = None
) -> DataFrame:
    """Reload the star schema in ``destination`` and return the written facts with their reason descriptions."""
    history = read_table(spark, source, ORDER_PLANS)
    orders = read_table(spark, source, ORDER_LOOKUP)
    warehouse = open_store(spark, destination)
    reload_star(history, orders, warehouse)
    return with_reason_descriptions(
        *warehouse.read_together(RESCHEDULE_FACTS, REASON_DIMENSION)
    )
