"""Streaming jobs for current order state and per-site data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.dates import day_of
from millwright.operators.lookup import skew_join
from millwright.plans.reschedules.history import (
    filter_maintenance_rows,
    reschedule_count,
)
from millwright.plans.reschedules.star import count_ids_per_order
from millwright.sources.batch_table import BatchTable
from millwright.sources.schemas import (
    DATE,
    LONG,
    TIMESTAMP_NTZ,
    ORDER_HISTORY,
    ORDER_LOOKUP,
    TEXT,
    Table,
)
from millwright.sources.store import read_table
from millwright.streaming.live_table import LiveTable
from millwright.workspace import stage

ORDER_STATES = Table(
    "order_states",
    numero_otm=TEXT,
    estado_actividad=TEXT,
    fecha_inicio=TIMESTAMP_NTZ,
    recorded_at=TIMESTAMP_NTZ,
    last_reason=TEXT,
    n_reschedules=LONG,
)

# Maps each metric to the SQL predicate for the incoming rows it counts.
INTAKE_COUNT_CONDITIONS = {
    "n_rows": "true",
    "n_no_reason": "reason IS NULL",
    "n_no_start": "fecha_inicio IS NULL",
    "n_unknown_order": "n_ids IS NULL",
}
INTAKE_WINDOWS = Table(
    "intake_windows",
    window_start=DATE,
    nombre_faena=TEXT,
    **dict.fromkeys(INTAKE_COUNT_CONDITIONS, LONG),
)
WINDOW_DAYS = 7


class LiveOrderStates(LiveTable):
    """One row per maintenance order, held in Spark's state store and upserted as new history rows arrive."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "live_order_states")
        self.table = BatchTable(spark, self.folder, ORDER_STATES, key=["numero_otm"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        recency_key = F.struct("recorded_at", "src_id")
        order_states_df = (
            filter_maintenance_rows(stream_df)
            .groupBy("numero_otm")
            .agg(
                F.max_by(
                    F.struct("estado_actividad", "fecha_inicio", "recorded_at"),
                    recency_key,
                ).alias("latest"),
                F.max_by(
                    "reason", F.when(F.col("reason").isNotNull(), recency_key)
                ).alias("last_reason"),
                reschedule_count(),
            )
        )
        return order_states_df.select(
            "numero_otm", "latest.*", "last_reason", "n_reschedules"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveIntakeQuality(LiveTable):
    """Per-site data quality counts over 7-day sliding windows of ``recorded_at``, checked against the order lookup."""

    def __init__(
        self, spark: SparkSession, orders: DataFrame, folder: str | None = None
    ) -> None:
        super().__init__(spark, folder, "live_intake_quality")
        self.known_orders = stage(count_ids_per_order(orders))
        self.table = BatchTable(
            spark, self.folder, INTAKE_WINDOWS, key=["window_start", "nombre_faena"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_maintenance_rows(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Pre-aggregate the micro-batch by day, then add each day's counts to every window that contains it."""
        window_counts_df = (
            skew_join(batch_df, self.known_orders, "numero_otm", narrow="table")
            .groupBy(day_of("recorded_at").alias("day"), "nombre_faena")
            .agg(
                *[
                    F.count_if(F.expr(condition)).alias(name)
                    for name, condition in INTAKE_COUNT_CONDITIONS.items()
                ]
            )
            .withColumn("age", F.explode(F.lit(list(range(WINDOW_DAYS)))))
            .withColumn("window_start", F.date_sub("day", "age"))
        )
        self.table.accumulate(
            batch_id, window_counts_df, **dict.fromkeys(INTAKE_COUNT_CONDITIONS, F.sum)
        )

    def read(self) -> DataFrame:
        return self.table.read()


def stream_order_current_state(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Update and return each order's latest status, start time, reason and reschedule count."""
    return LiveOrderStates(spark, destination).catch_up(source, ORDER_HISTORY)


def stream_intake_quality(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Update and return each site's weekly counts of missing reasons, missing dates and unknown orders."""
    orders_df = read_table(spark, source, ORDER_LOOKUP)
    return LiveIntakeQuality(spark, orders_df, destination).catch_up(
        source, ORDER_HISTORY
    )
