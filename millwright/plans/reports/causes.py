"""Reports on reschedule reasons: frequency, resulting delays and transitions between reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.dates import days_between
from millwright.operators.grouping import global_sum
from millwright.operators.lookup import skew_join
from millwright.operators.numbering import number_rows
from millwright.operators.sequencing import lag, lead, with_window_measures
from millwright.plans.reschedules.history import start_sort_keys, read_maintenance_rows
from millwright.plans.reschedules.reasons import (
    RULE_COLUMNS,
    fill_reasons,
    compute_modes,
)
from millwright.plans.reschedules.star import (
    REASON_TEXT,
    count_ids_per_order,
    get_resolved_reschedules,
)
from millwright.sources.schemas import ORDER_LOOKUP
from millwright.sources.store import Location, read_table
from millwright.workspace import stage


def delay_by_reason(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the total, median and maximum delay per reason, in days since the order's previous start date."""
    history = read_maintenance_rows(spark, source).select(
        "numero_otm", "fecha_inicio", "src_id", *RULE_COLUMNS
    )
    with_previous = with_window_measures(
        history,
        ["numero_otm"],
        start_sort_keys(),
        previous=lag(F.struct("fecha_inicio")),
    )
    delays = stage(
        with_previous.filter("previous IS NOT NULL")
        .groupBy(
            *RULE_COLUMNS,
            days_between("previous.fecha_inicio", "fecha_inicio").alias("days"),
        )
        .agg(F.count("*").alias("n"))
    )
    imputed = fill_reasons(delays, compute_modes(delays, weight="n"))
    # The exact median needs one count per distinct delay, so the histogram size is bounded by the date range.
    histogram = imputed.groupBy("reason", "days").agg(F.sum("n").alias("n"))
    return histogram.groupBy("reason").agg(
        F.expr("sum(n) AS n_reschedules"),
        F.expr("sum(IF(days IS NULL, 0, n)) AS n_measured"),
        F.expr("sum(days * n) AS total_days"),
        F.expr("percentile(days, 0.5, n) AS median_days"),
        F.expr("max(days) AS max_days"),
    )


def reason_pareto(spark: SparkSession, source: Location) -> DataFrame:
    """Rank the star schema's reasons by fact count, with their individual and cumulative share of all facts."""
    history = read_maintenance_rows(spark, source)
    per_order = (
        get_resolved_reschedules(history)
        .groupBy("reason", "numero_otm")
        .agg(F.count("*").alias("n"))
    )
    reason_counts = (
        skew_join(
            per_order,
            count_ids_per_order(read_table(spark, source, ORDER_LOOKUP)),
            "numero_otm",
            keys_like=history,
        )
        .fillna({"n_ids": 0})
        .groupBy("reason")
        .agg(F.expr("sum(n * n_ids) AS n_facts"), F.expr("sum(n_ids) AS n_orders"))
    )
    ranked = number_rows(
        reason_counts,
        "reason_rank",
        [F.desc("n_facts"), "reason"],
        facts_so_far="n_facts",
    )
    total_facts = global_sum(ranked, "n_facts")
    return ranked.select(
        F.col("reason").alias(REASON_TEXT),
        "n_facts",
        "n_orders",
        "reason_rank",
        F.try_divide("n_facts", total_facts).alias("fact_share"),
        F.try_divide("facts_so_far", total_facts).alias("cumulative_share"),
    )


def reason_transitions(spark: SparkSession, source: Location) -> DataFrame:
    """Count transitions between consecutive reasons in each order's facts. A null ``to_reason`` marks the last fact."""
    resolved = stage(get_resolved_reschedules(read_maintenance_rows(spark, source)))
    with_next = with_window_measures(
        resolved, ["numero_otm"], start_sort_keys(), to_reason=lead(F.col("reason"))
    )
    order_id_counts = count_ids_per_order(read_table(spark, source, ORDER_LOOKUP))
    transitions = stage(
        skew_join(with_next, order_id_counts, "numero_otm", "inner", keys_like=resolved)
        .groupBy(F.col("reason").alias("from_reason"), "to_reason")
        .agg(F.sum("n_ids").alias("n_transitions"))
    )
    outgoing_totals = transitions.groupBy("from_reason").agg(
        F.sum("n_transitions").alias("n_facts")
    )
    return skew_join(transitions, outgoing_totals, "from_reason", "inner").selectExpr(
        "from_reason",
        "to_reason",
        "n_transitions",
        "n_transitions / n_facts AS probability",
    )
