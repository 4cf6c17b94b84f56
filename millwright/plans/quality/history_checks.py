"""Data quality checks for suspicious history rows and orders that the reschedule load accepts without validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.normalization import lowercase_and_strip
from millwright.operators.grouping import first_per_group
from millwright.operators.lookup import skew_join
from millwright.operators.sequencing import (
    max_preceding,
    min_preceding,
    with_window_measures,
)
from millwright.plans.reschedules.history import is_maintenance, read_maintenance_rows
from millwright.plans.reschedules.star import prepare_order_lookup
from millwright.sources.schemas import ORDER_LOOKUP, PLAN_FIELDS
from millwright.sources.store import Location, read_table
from millwright.workspace import stage


def unmoved_reschedules(spark: SparkSession, source: Location) -> DataFrame:
    """Find rows counted as reschedules even though an older row of the same order has the same start date.

    ``same_date_as`` is the id of the oldest such row. ``copy_of`` is set for duplicates that match on every plan field.
    """
    history = read_maintenance_rows(spark, source).select("src_id", *PLAN_FIELDS)
    same_date = stage(
        _with_min_duplicate_id(
            history, ["numero_otm", "fecha_inicio"], "same_date_as", "inner"
        )
    )
    unmoved = _with_min_duplicate_id(
        same_date, list(PLAN_FIELDS), "original", "left"
    ).filter("src_id > same_date_as")
    copy_of = F.nullif("original", "src_id").alias("copy_of")
    return unmoved.select(
        "src_id", "numero_otm", "fecha_inicio", "same_date_as", copy_of
    )


def order_lookup_reconciliation(spark: SparkSession, source: Location) -> DataFrame:
    """Find maintenance orders that are missing from the order lookup, duplicated in it, or have no history.

    For a missing order, ``near_otm_id`` references an entry that differs only in case or surrounding whitespace.
    """
    orders = prepare_order_lookup(read_table(spark, source, ORDER_LOOKUP))
    history_keys = read_maintenance_rows(spark, source).select(
        "numero_otm", F.lit(True).alias("in_history")
    )
    lookup_keys = orders.filter(is_maintenance()).select(
        "numero_otm", F.lit(False).alias("in_history")
    )
    mismatch_type = (
        F.when(F.col("lookup_rows") == 0, "missing")
        .when(F.col("lookup_rows") > 1, "ambiguous")
        .when(F.col("history_rows") == 0, "unused")
    )
    mismatches = (
        history_keys.unionByName(lookup_keys)
        .groupBy(F.col("numero_otm").alias("order_number"))
        .agg(
            F.count_if("in_history").alias("history_rows"),
            F.count_if(~F.col("in_history")).alias("lookup_rows"),
        )
        .withColumns(
            {
                "problem": mismatch_type,
                "loose_number": lowercase_and_strip("order_number"),
            }
        )
        .filter("problem IS NOT NULL")
    )
    normalized_lookup = orders.groupBy(
        lowercase_and_strip("numero_otm").alias("loose_number")
    ).agg(F.min("otm_id").alias("otm_id"))
    near_otm_id = F.when(F.col("problem") == "missing", F.col("otm_id")).alias(
        "near_otm_id"
    )
    return mismatches.join(normalized_lookup, "loose_number", "left").select(
        "order_number", "problem", "history_rows", "lookup_rows", near_otm_id
    )


def ambiguous_first_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Find orders with rows tied on the earliest start date, where only the row id determines which is dropped.

    ``choice_matters`` is true if the tied rows differ in a column used by the reason imputation rule.
    """
    rule_inputs = F.struct("actividad", "estado_actividad", "reason")
    start_date_stats = (
        read_maintenance_rows(spark, source)
        .groupBy("numero_otm", F.col("fecha_inicio").alias("first_start"))
        .agg(
            F.count("*").alias("n_tied"),
            F.min("src_id").alias("dropped_src_id"),
            (F.min(rule_inputs) != F.max(rule_inputs)).alias("choice_matters"),
        )
    )
    return first_per_group(
        start_date_stats, ["numero_otm"], [F.isnull("first_start"), "first_start"]
    ).filter("n_tied > 1")


def late_history_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Find late-arriving rows that start before a previously recorded row of their order, renumbering loaded facts.

    ``displaces_first`` flags rows that start before all previous rows, turning the former first row into a reschedule.
    """
    history = read_maintenance_rows(spark, source).filter("fecha_inicio IS NOT NULL")
    history = history.select("src_id", "numero_otm", "fecha_inicio", "recorded_at")
    # Emit each row twice: known=False reads the running min/max, and known=True updates it. The False copies sort
    # first, so rows with the same recorded_at are not compared with each other.
    known_start = F.when(F.col("known"), F.col("fecha_inicio"))
    with_bounds = with_window_measures(
        history.withColumn("known", F.explode(F.lit([False, True]))),
        ["numero_otm"],
        ["recorded_at", "known", "src_id"],
        earliest_known_start=min_preceding(known_start),
        latest_known_start=max_preceding(known_start),
    )
    return with_bounds.filter(
        "NOT known AND fecha_inicio < latest_known_start"
    ).selectExpr(
        *history.columns,
        "latest_known_start",
        "fecha_inicio < earliest_known_start AS displaces_first",
    )


def _with_min_duplicate_id(
    df: DataFrame, keys: Sequence[str], output_column: str, how: str
) -> DataFrame:
    """Join each row to the minimum ``src_id`` among rows sharing its ``keys``, if those keys are duplicated."""
    groups = df.groupBy(*keys).agg(
        F.min("src_id").alias(output_column), F.count("*").alias("n")
    )
    return skew_join(
        df, stage(groups.filter("n > 1").drop("n")), keys, how, null_safe=True
    )
