"""Dashboard metrics built from compact summaries that can be merged across tasks, sites and months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from millwright.functions.dates import days_between, month_of
from millwright.operators.lookup import skew_join
from millwright.plans.reports.orders import rollup_by_site_month
from millwright.plans.reschedules.history import (
    count_reschedules,
    read_maintenance_rows,
)
from millwright.sources.schemas import DATE, LONG, TEXT, Table
from millwright.sources.store import Location, open_store
from millwright.workspace import stage

RESCHEDULE_SUMMARIES = Table(
    "reschedule_summaries",
    nombre_faena=TEXT,
    month_start=DATE,
    n_reschedules=LONG,
    orders=BinaryType(),
    machines=BinaryType(),
)

# A HyperLogLog sketch of 2^15 registers has a standard error of 0.6%.
SKETCH_BITS = 15
DELAY_PERCENTILES = (50, 90, 99)


def summarize_reschedules(history: DataFrame) -> DataFrame:
    """Count reschedules and build HyperLogLog sketches of their orders and machines, per site and recording month."""
    history = history.withColumn("month_start", month_of("recorded_at"))
    counts = count_reschedules(
        history, "nombre_faena", "month_start", "numero_otm", "codigo_interno"
    )
    return counts.groupBy("nombre_faena", "month_start").agg(
        F.sum("n").alias("n_reschedules"),
        _hll_sketch("numero_otm").alias("orders"),
        _hll_sketch("codigo_interno").alias("machines"),
    )


def merge_summary_estimates() -> list[Column]:
    """Return aggregate expressions that merge stored summaries into a total and approximate distinct counts."""
    return [
        F.sum("n_reschedules").alias("n_reschedules"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("machines")).alias("approx_machines"),
    ]


def approx_rescheduled_orders(
    spark: SparkSession, source: Location, destination: Location | None = None
) -> DataFrame:
    """Write the summaries and use them to estimate distinct orders and machines per site and month, with totals."""
    warehouse = open_store(spark, destination)
    warehouse.replace(
        {
            RESCHEDULE_SUMMARIES: summarize_reschedules(
                read_maintenance_rows(spark, source)
            )
        }
    )
    return rollup_by_site_month(
        warehouse.read(RESCHEDULE_SUMMARIES), *merge_summary_estimates()
    )


def approx_slip_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the p50, p90 and p99 reschedule delay per activity, in days from the original date.

    Delays are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    history = read_maintenance_rows(spark, source).withColumn(
        "slip", days_between("fecha_original", "fecha_inicio")
    )
    activity_window = Window.partitionBy("actividad")
    histogram = (
        count_reschedules(history, "actividad", "slip")
        .filter("slip IS NOT NULL")
        .withColumns(
            {
                "reached": F.sum("n").over(activity_window.orderBy("slip")),
                "n_measured": F.sum("n").over(activity_window),
            }
        )
    )
    percentiles = [
        F.expr(
            f"min(slip) FILTER (WHERE 100 * reached >= {percent} * n_measured) AS p{percent}_days"
        )
        for percent in DELAY_PERCENTILES
    ]
    return histogram.groupBy("actividad", "n_measured").agg(*percentiles)


def approx_frequent_reasons(
    spark: SparkSession, source: Location, min_percent: float = 1.0
) -> DataFrame:
    """Return the reasons that account for at least ``min_percent`` of the non-null reasons at each site.

    The counts are exact: plain counters merge as well as a sketch and also allow subtracting each order's first row.
    """
    counts = count_reschedules(
        read_maintenance_rows(spark, source), "nombre_faena", "reason"
    )
    reason_counts = stage(counts.filter("reason IS NOT NULL"))
    site_totals = reason_counts.groupBy("nombre_faena").agg(F.sum("n").alias("n_given"))
    return (
        skew_join(reason_counts, site_totals, "nombre_faena", "inner", null_safe=True)
        .filter(F.col("n") * 100 >= F.col("n_given") * min_percent)
        .select("nombre_faena", "reason", "n_given", F.col("n").alias("approx_count"))
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
