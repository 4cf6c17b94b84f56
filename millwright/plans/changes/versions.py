"""Build SCD Type 2 versions of each order's schedule for point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.sequencing import lag, lead, row_number, with_window_measures
from millwright.plans.reschedules.history import read_maintenance_rows
from millwright.sources.schemas import LONG, TIMESTAMP_NTZ, TEXT, Table
from millwright.sources.store import Location, open_store
from millwright.workspace import stage, staging_scope

SCHEDULE_VERSIONS = Table(
    "order_schedule_versions",
    numero_otm=TEXT,
    version_no=LONG,
    fecha_inicio=TIMESTAMP_NTZ,
    estado_actividad=TEXT,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
)


def build_schedule_versions(history: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per interval in which an order's start and status are unchanged. The last is open-ended.

    Rows with the same ``recorded_at`` are deduplicated per order, keeping the highest id. Each version takes its
    ``passthrough_columns`` from the row that starts it.
    """
    latest_record = F.max_by(
        F.struct(
            F.struct("fecha_inicio", "estado_actividad").alias("plan"),
            *passthrough_columns,
        ),
        "src_id",
    )
    deduplicated = history.groupBy(
        "numero_otm", F.col("recorded_at").alias("valid_from")
    ).agg(latest_record.alias("saved"))
    deduplicated = stage(deduplicated.select("numero_otm", "valid_from", "saved.*"))
    with_previous = with_window_measures(
        deduplicated, ["numero_otm"], ["valid_from"], previous=lag(F.col("plan"))
    )
    changes = stage(
        with_previous.filter("NOT plan <=> previous").select(
            "numero_otm", "valid_from", "plan.*", *passthrough_columns
        )
    )
    return with_window_measures(
        changes,
        ["numero_otm"],
        ["valid_from"],
        version_no=row_number(),
        valid_to=lead(F.col("valid_from")),
    )


def order_schedule_versions(
    spark: SparkSession, source: Location, destination: Location | None = None
) -> DataFrame:
    """Write the effective-dated schedule versions of every maintenance order to ``destination``, and return them."""
    warehouse = open_store(spark, destination)
    with staging_scope(spark):
        warehouse.replace(
            {
                SCHEDULE_VERSIONS: build_schedule_versions(
                    read_maintenance_rows(spark, source)
                )
            }
        )
    return warehouse.read(SCHEDULE_VERSIONS)
