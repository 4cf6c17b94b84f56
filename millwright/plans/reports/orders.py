"""Reports on maintenance reschedule frequency and delays by order, site and machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.dates import day_of, days_between, month_of
from millwright.operators.grouping import standing, top_per_group
from millwright.plans.reschedules.history import (
    start_sort_keys,
    count_reschedules,
    first_rows,
    read_maintenance_rows,
    reschedule_count,
)
from millwright.plans.reschedules.reasons import (
    RULE_COLUMNS,
    fill_reasons,
    build_imputed_reschedules,
    compute_modes,
)
from millwright.sources.store import Location
from millwright.workspace import stage


def rollup_by_site_month(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per site and month, per site and overall. ``grain`` distinguishes totals from null sites or months."""
    grain = F.when(F.grouping("nombre_faena") == 1, "all").when(
        F.grouping("month_start") == 1, "site"
    )
    totals = df.rollup("nombre_faena", "month_start").agg(
        *aggregates, grain.otherwise("site_month").alias("grain")
    )
    return totals.select("grain", *totals.columns[:-1])


def order_reschedule_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Return each maintenance order's reschedule count, delay from the original date and last reason."""
    history = read_maintenance_rows(spark, source)
    orders = history.groupBy("numero_otm").agg(
        reschedule_count(),
        F.min("fecha_original").alias("original_date"),
        F.min("fecha_inicio").alias("first_start"),
        F.max("fecha_inicio").alias("last_start"),
        F.max_by(F.struct(*RULE_COLUMNS), F.struct(*start_sort_keys())).alias(
            "last_row"
        ),
    )
    modes = compute_modes(count_reschedules(history, *RULE_COLUMNS), weight="n")
    imputed = fill_reasons(
        orders.select("*", "last_row.*").drop("last_row"), modes, keys_like=history
    )
    return imputed.select(
        "numero_otm",
        "n_reschedules",
        "original_date",
        "first_start",
        "last_start",
        days_between("original_date", "last_start").alias("slip_days"),
        F.when(F.col("n_reschedules") > 0, F.col("reason")).alias("last_reason"),
    )


def site_month_reschedule_rate(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the share of orders rescheduled, by the site and month of their original plan, with totals."""
    orders = first_rows(
        read_maintenance_rows(spark, source),
        "nombre_faena",
        aggregates=[reschedule_count()],
    )
    totals = rollup_by_site_month(
        orders.withColumn("month_start", month_of("fecha_inicio")),
        F.count("*").alias("n_orders"),
        F.count_if(F.col("n_reschedules") > 0).alias("n_rescheduled"),
        F.sum("n_reschedules").alias("n_reschedules"),
    )
    return totals.withColumn(
        "reschedule_rate", F.col("n_rescheduled") / F.col("n_orders")
    )


def top_rescheduled_equipment(
    spark: SparkSession, source: Location, top: int = 10
) -> DataFrame:
    """Return the ``top`` machines per site by reschedule count, with their order count and most frequent reason."""
    machine_keys = ["nombre_faena", "codigo_interno"]
    reschedules = build_imputed_reschedules(
        read_maintenance_rows(spark, source), *machine_keys, "numero_otm"
    )
    counts = stage(
        reschedules.dropna(subset=machine_keys)
        .groupBy(*machine_keys, "numero_otm", "reason")
        .count()
    )
    order_counts = counts.groupBy(*machine_keys).agg(
        F.count_distinct("numero_otm").alias("n_orders")
    )
    main_reason = F.min(F.when(F.col("reason").isNotNull(), standing("reason", "n")))[
        "value"
    ]
    machine_stats = (
        counts.groupBy(*machine_keys, "reason")
        .agg(F.sum("count").alias("n"))
        .groupBy(*machine_keys)
        .agg(F.sum("n").alias("n_reschedules"), main_reason.alias("main_reason"))
        .join(order_counts, machine_keys)
    )
    ranked = top_per_group(
        machine_stats,
        ["nombre_faena"],
        [F.desc("n_reschedules"), "codigo_interno"],
        top,
        "site_rank",
    )
    return ranked.select(
        *machine_keys, "site_rank", "n_reschedules", "n_orders", "main_reason"
    )


def postponed_backlog(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each site's backlog by day: the number of orders between their first and last planned start."""
    exit_date = day_of(F.max("fecha_inicio")).alias("left")
    orders = first_rows(
        read_maintenance_rows(spark, source), "nombre_faena", aggregates=[exit_date]
    )
    intervals = orders.withColumn("entered", day_of("fecha_inicio")).filter(
        F.col("entered") < F.col("left")
    )
    daily_changes = (
        intervals.unpivot("nombre_faena", ["entered", "left"], "move", "backlog_date")
        .groupBy("nombre_faena", "backlog_date")
        .agg(
            *[
                F.count_if(F.col("move") == event).alias(f"n_{event}")
                for event in ("entered", "left")
            ]
        )
    )
    # Each window partition has at most one row per calendar day.
    running_window = Window.partitionBy("nombre_faena").orderBy("backlog_date")
    return daily_changes.withColumn(
        "n_waiting", F.sum(F.col("n_entered") - F.col("n_left")).over(running_window)
    )
