"""Reports linking purchases to their work orders: parts-related reschedules and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.dates import days_between
from millwright.operators.sequencing import (
    lag,
    max_preceding,
    with_window_measures,
    sum_preceding,
)
from millwright.plans.purchases.texts import (
    ITEM,
    read_item_lines,
    read_lines,
    with_item_term,
)
from millwright.plans.reschedules.history import (
    first_rows,
    is_maintenance,
    read_maintenance_rows,
    reschedule_count,
    reschedule_rows,
)
from millwright.sources.schemas import ORDER_HISTORY
from millwright.sources.store import Location, read_table
from millwright.workspace import stage


def purchase_before_reschedule(spark: SparkSession, source: Location) -> DataFrame:
    """Return each reschedule with its order's purchase line count and latest line as of that time.

    Lines and reschedules are unioned into one timeline per order to avoid a many-to-many join.
    """
    lines = read_lines(spark, source, "numero_otm", "requested_at", ITEM.column)
    requests = with_item_term(
        lines.filter(is_maintenance() & F.col("requested_at").isNotNull())
    ).selectExpr(
        "numero_otm",
        "requested_at AS moment",
        "false AS is_reschedule",
        "line_id AS id",
        "item_term",
    )
    reschedules = reschedule_rows(read_maintenance_rows(spark, source)).selectExpr(
        "numero_otm", "recorded_at AS moment", "true AS is_reschedule", "src_id AS id"
    )
    is_request = ~F.col("is_reschedule")
    timeline = with_window_measures(
        stage(requests.unionByName(reschedules, allowMissingColumns=True)),
        ["numero_otm"],
        ["moment", "is_reschedule", "id"],
        n_earlier_lines=sum_preceding(is_request.cast("long")),
        latest=max_preceding(F.when(is_request, F.struct("moment", "id", "item_term"))),
    )
    return timeline.filter("is_reschedule").selectExpr(
        "id AS src_id",
        "numero_otm",
        "n_earlier_lines",
        "latest.id AS line_id",
        "latest.moment AS requested_at",
        "latest.item_term",
    )


def item_reschedule_impact(spark: SparkSession, source: Location) -> DataFrame:
    """Compare the reschedule rate of the orders that request each standard item with the overall rate."""
    orders = stage(
        read_maintenance_rows(spark, source)
        .groupBy("numero_otm")
        .agg(reschedule_count())
    )
    order_items = (
        read_item_lines(spark, source, "numero_otm")
        .filter(is_maintenance())
        .drop("line_id")
        .distinct()
    )
    n_rescheduled = F.count_if(F.col("n_reschedules") > 0)
    rate = n_rescheduled / F.count("*")
    overall_rate = orders.agg(F.try_divide(n_rescheduled, F.count("*"))).scalar()
    return (
        order_items.join(orders, "numero_otm")
        .groupBy("item_term")
        .agg(
            F.count("*").alias("n_orders"),
            n_rescheduled.alias("n_rescheduled"),
            rate.alias("reschedule_rate"),
            # The exact median is cheap: Spark keeps one counter per distinct value, and cardinality is low here.
            F.median("n_reschedules").alias("median_reschedules"),
        )
        .withColumn("rate_ratio", F.try_divide("reschedule_rate", overall_rate))
    )


def repeat_item_purchases(
    spark: SparkSession, source: Location, within_days: int = 30
) -> DataFrame:
    """Flag failed repairs: items requested for a machine again, on another order, ``within_days`` of the last time."""
    history = read_table(spark, source, ORDER_HISTORY).filter("numero_otm IS NOT NULL")
    order_machines = (
        first_rows(history, "codigo_interno")
        .select("numero_otm", "codigo_interno")
        .dropna()
    )
    first_requests = (
        read_item_lines(spark, source, "numero_otm", "requested_at")
        .filter("requested_at IS NOT NULL")
        .groupBy("numero_otm", "item_term")
        .agg(F.min("requested_at").alias("needed_at"))
        .join(order_machines, "numero_otm")
    )
    sort_keys = ["needed_at", "numero_otm"]
    with_previous = with_window_measures(
        stage(first_requests),
        ["codigo_interno", "item_term"],
        sort_keys,
        previous=lag(F.struct(*sort_keys)),
    )
    return with_previous.select(
        "numero_otm",
        "item_term",
        "codigo_interno",
        "needed_at",
        F.col("previous.numero_otm").alias("previous_order"),
        days_between("previous.needed_at", "needed_at").alias("gap_days"),
    ).filter(F.col("gap_days") <= within_days)
