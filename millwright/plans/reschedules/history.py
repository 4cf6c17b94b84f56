"""Identify reschedules in the order history.

The history gets a row each time an order's plan is saved. For each maintenance order, the row with the
earliest start is the original plan and all other rows are reschedules. Standing orders heavily skew the
data, so nothing here shuffles all rows of an order into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.text import blank_to_null
from millwright.operators.grouping import earliest_id, first_per_group
from millwright.operators.numbering import number_rows
from millwright.sources.schemas import ORDER_HISTORY, ORDER_PLANS
from millwright.sources.store import Location, read_table

MAINTENANCE_PREFIX = "M"

# Maps source column names to warehouse column names, where they differ.
WAREHOUSE_COLUMN_NAMES = {
    "codigo_interno": "equipo_desc",
    "numero_otm": "otm_desc",
    "motivo_no_cumplimiento": "motivo_reprogramacion_desc",
}


def is_maintenance(order_number_column: str = "numero_otm") -> Column:
    """Return a predicate that matches maintenance order numbers."""
    return F.col(order_number_column).startswith(MAINTENANCE_PREFIX)


def order_number_block() -> Column:
    """Return the prefix shared by 100 consecutive order numbers, used as the clustering key of stored tables."""
    return F.left("numero_otm", F.length("numero_otm") - 2)


def start_sort_keys() -> list[Column | str]:
    """Return the sort keys within an order: planned start with nulls last, then row id as the tiebreaker."""
    return [F.isnull("fecha_inicio"), "fecha_inicio", "src_id"]


def global_sort_keys() -> list[Column | str]:
    """Return the sort keys across all rows: order number, then :func:`start_sort_keys`."""
    return ["numero_otm", *start_sort_keys()]


def reschedule_count() -> Column:
    """Return the ``n_reschedules`` aggregate for rows grouped by order."""
    return (F.count("*") - 1).alias("n_reschedules")


def filter_maintenance_rows(history: DataFrame) -> DataFrame:
    """Filter to maintenance orders and add the stripped ``reason``, which is null if blank."""
    return history.filter(is_maintenance()).withColumn(
        "reason", blank_to_null("motivo_no_cumplimiento")
    )


def read_maintenance_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Read the order history from ``source`` and apply :func:`filter_maintenance_rows`."""
    return filter_maintenance_rows(read_table(spark, source, ORDER_HISTORY))


def first_rows(
    df: DataFrame, *columns: str, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Return each order's original plan (number, start, row id and ``columns``), with per-order ``aggregates``."""
    required_columns = dict.fromkeys(["numero_otm", "fecha_inicio", "src_id", *columns])
    return first_per_group(
        df.select(*required_columns), ["numero_otm"], start_sort_keys(), *aggregates
    )


def reschedule_rows(df: DataFrame) -> DataFrame:
    """Drop each order's first row. The anti join is keyed on row id, so it is unaffected by skew."""
    first_ids = df.groupBy("numero_otm").agg(
        earliest_id("fecha_inicio", "src_id").alias("src_id")
    )
    return df.join(first_ids.select("src_id"), "src_id", "left_anti")


def count_reschedules(df: DataFrame, *columns: str) -> DataFrame:
    """Return the reschedule count ``n``, grouped by ``columns``.

    Counting all rows and subtracting the first rows avoids the join in :func:`reschedule_rows`.
    """
    increments = df.select(*columns, F.lit(1).alias("n"))
    decrements = first_rows(df, *columns).select(*columns, F.lit(-1).alias("n"))
    return (
        increments.unionByName(decrements)
        .groupBy(*columns)
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )


def extract_reschedules(spark: SparkSession, source: Location) -> DataFrame:
    """Extract all reschedules with raw values and warehouse column names, numbered by order and start."""
    reschedules = reschedule_rows(
        read_table(spark, source, ORDER_PLANS).filter(is_maintenance())
    )
    return number_rows(reschedules, "sort_pos", global_sort_keys()).withColumnsRenamed(
        WAREHOUSE_COLUMN_NAMES
    )
