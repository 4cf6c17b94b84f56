"""Maintenance time series: month-end plan snapshots, order completion times and repairs during postponements.

Orders are pre-aggregated by day or month, so every window partition has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.dates import day_of, days_between, month_of
from millwright.plans.changes.versions import build_schedule_versions
from millwright.plans.reschedules.history import is_maintenance, read_maintenance_rows
from millwright.sources.schemas import ORDER_HISTORY
from millwright.sources.store import Location, read_table

REPAIR_PREFIX = "R"
# Sentinel start dates that planners enter for orders that are not yet scheduled.
PLACEHOLDER_DATES = (date(1970, 1, 1), date(2099, 12, 31))


def order_plan_as_of(spark: SparkSession, source: Location) -> DataFrame:
    """Count due, upcoming and undated maintenance orders per site and status as of each month end."""
    history = read_maintenance_rows(spark, source)
    last_month = history.agg(F.max(month_of("recorded_at"))).first()[0]
    versions = build_schedule_versions(history, "nombre_faena").select(
        "nombre_faena",
        "estado_actividad",
        month_of("fecha_inicio").alias("due"),
        month_of("valid_from").alias("first"),
        F.coalesce(F.add_months(month_of("valid_to"), -1), F.lit(last_month)).alias(
            "last"
        ),
    )
    version_counts = versions.filter("first <= last").groupBy(*versions.columns).count()
    snapshots = version_counts.withColumn(
        "month", F.explode(F.expr("sequence(0, int(months_between(last, first)))"))
    )
    month_end = F.last_day(F.add_months("first", "month"))
    conditions = {
        "orders": "true",
        "due": "due <= month_end",
        "ahead": "due > month_end",
        "undated": "due IS NULL",
    }
    return (
        snapshots.withColumn("month_end", month_end)
        .groupBy("month_end", "nombre_faena", "estado_actividad")
        .agg(
            *[
                F.expr(f"sum(IF({condition}, count, 0)) AS n_{name}")
                for name, condition in conditions.items()
            ]
        )
    )


def order_completion_curve(
    spark: SparkSession, source: Location, done_status: str = "realizada"
) -> DataFrame:
    """Estimate the share of each site's maintenance orders that are still open, by days since opening.

    Uses the Kaplan-Meier estimator: orders still open at the latest recorded timestamp are right-censored.
    """
    history = read_table(spark, source, ORDER_HISTORY)
    orders = history.filter(is_maintenance()).groupBy("numero_otm")
    orders = orders.agg(
        _first_recorded_value("nombre_faena"),
        F.min("recorded_at").alias("opened"),
        F.min(
            F.when(F.lower("estado_actividad") == done_status, F.col("recorded_at"))
        ).alias("done"),
    )
    end_time = F.coalesce("done", history.agg(F.max("recorded_at")).scalar())
    by_age = orders.withColumn("age_days", days_between("opened", end_time)).groupBy(
        "nombre_faena", "age_days"
    )
    by_age = by_age.agg(
        F.count("done").alias("n_completed"),
        F.count_if(F.isnull("done")).alias("n_unfinished"),
    )
    site_window = Window.partitionBy("nombre_faena")
    at_risk = F.sum(F.col("n_completed") + F.col("n_unfinished")).over(
        site_window.orderBy(F.desc("age_days"))
    )
    open_share = F.product(1 - F.col("n_completed") / F.col("n_at_risk")).over(
        site_window.orderBy("age_days")
    )
    risk_table = by_age.select(
        "nombre_faena",
        "age_days",
        at_risk.alias("n_at_risk"),
        "n_completed",
        "n_unfinished",
    )
    return risk_table.withColumn("open_share", open_share)


def repairs_while_postponed(
    spark: SparkSession,
    source: Location,
    placeholders: Sequence[date] = PLACEHOLDER_DATES,
) -> DataFrame:
    """Count each machine's days with postponed maintenance and the repair orders opened on those days.

    An order is postponed from its earliest planned start (inclusive) to its latest (exclusive). Overlapping
    intervals are merged, and a ``spell`` is a run of consecutive postponed days.
    """
    history = read_table(spark, source, ORDER_HISTORY)
    is_repair = F.col("numero_otm").startswith(REPAIR_PREFIX)
    start_date = F.when(
        is_maintenance() & ~day_of("fecha_inicio").isin(list(placeholders)),
        day_of("fecha_inicio"),
    )
    orders = history.filter(is_maintenance() | is_repair).groupBy("numero_otm")
    orders = orders.agg(
        _first_recorded_value("codigo_interno"),
        day_of(F.min("recorded_at")).alias("opened"),
        F.min(start_date).alias("first"),
        F.max(start_date).alias("last"),
        is_repair.cast("int").alias("repair"),
    )
    events = orders.selectExpr(
        "codigo_interno",
        "stack(3, opened, 0, repair, first, 1, 0, last, -1, 0) AS (day, change, repairs)",
    )
    daily_events = events.dropna().groupBy("codigo_interno", "day")
    daily_events = daily_events.agg(
        F.sum("change").alias("change"), F.sum("repairs").alias("repairs")
    )

    day_window = Window.partitionBy("codigo_interno").orderBy("day")
    intervals = daily_events.withColumns(
        {
            "waiting": F.sum("change").over(day_window),
            "length": days_between("day", F.lead("day").over(day_window)),
        }
    )
    spell_id = F.when(
        F.col("waiting") > 0, F.count_if(F.col("waiting") == 0).over(day_window)
    )
    spells = intervals.withColumn("spell", spell_id).groupBy("codigo_interno", "spell")
    spells = spells.agg(
        F.expr("sum(IF(waiting > 0, length, 0)) AS length"),
        F.sum("repairs").alias("repairs"),
    )
    return spells.groupBy("codigo_interno").agg(
        F.sum("length").alias("postponed_days"),
        F.count("spell").alias("n_spells"),
        F.max("length").alias("longest_spell_days"),
        F.sum("repairs").alias("n_repairs"),
        F.expr("sum(nvl2(spell, repairs, 0)) AS n_repairs_while_postponed"),
    )


def _first_recorded_value(column: str) -> Column:
    return F.min_by(column, F.struct("recorded_at", "src_id")).alias(column)
