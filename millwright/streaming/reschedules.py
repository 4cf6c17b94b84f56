"""Streaming jobs that maintain reschedules and their most frequent reasons as history rows arrive.

If a new row sorts before its order's first row, however late it arrives, the former first row becomes a reschedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.lookup import skew_join
from millwright.operators.sequencing import row_number, with_window_measures
from millwright.plans.changes.stored_modes import StoredModes
from millwright.plans.reschedules.history import (
    start_sort_keys,
    first_rows,
    filter_maintenance_rows,
    order_number_block,
)
from millwright.plans.reschedules.reasons import (
    RULE_COLUMNS,
    format_modes,
    count_reason_votes,
)
from millwright.sources.batch_table import BatchTable
from millwright.sources.schemas import LONG, TIMESTAMP_NTZ, ORDER_HISTORY, TEXT, Table
from millwright.streaming.live_table import LiveTable
from millwright.workspace import stage

_ROW_FIELDS = {"src_id": LONG, "numero_otm": TEXT, "fecha_inicio": TIMESTAMP_NTZ}
NUMBERED_ROWS = Table("numbered_rows", **_ROW_FIELDS, reschedule_no=LONG)
FIRST_ROWS = Table("first_rows", **_ROW_FIELDS, **dict.fromkeys(RULE_COLUMNS, TEXT))


class LiveReschedules(LiveTable):
    """Reschedules numbered sequentially within each order. Each order's first row is also stored, as number 0."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "live_reschedules")
        self.table = BatchTable(
            spark,
            self.folder,
            NUMBERED_ROWS,
            key=["src_id"],
            cluster_by=order_number_block(),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_maintenance_rows(stream_df).select(*_ROW_FIELDS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Renumber and upsert each order's rows from its earliest new row onward.

        Earlier stored rows keep their numbers. They are counted to get the offset, but are not copied or sorted.
        """
        batch_df = stage(batch_df)
        sort_key = F.struct(
            F.isnull("fecha_inicio").alias("undated"), "fecha_inicio", "src_id"
        )
        earliest_df = stage(
            batch_df.groupBy("numero_otm").agg(F.min(sort_key).alias("earliest"))
        )
        stored_df = self.table.read(
            before=batch_id, matching=earliest_df.select("numero_otm")
        )
        stored_df = skew_join(
            stored_df,
            earliest_df,
            "numero_otm",
            "inner",
            keys_like=self.table.all_versions(),
        )
        offsets_df = stage(
            stored_df.filter(sort_key < F.col("earliest")).groupBy("numero_otm").count()
        )
        affected_df = stage(
            batch_df.unionByName(
                stored_df.filter(sort_key > F.col("earliest")).select(*_ROW_FIELDS)
            )
        )
        numbered_df = with_window_measures(
            affected_df, ["numero_otm"], start_sort_keys(), place=row_number(start=0)
        )
        numbered_df = skew_join(
            numbered_df, offsets_df, "numero_otm", keys_like=affected_df
        )
        self.table.write(
            batch_id,
            numbered_df.withColumn(
                "reschedule_no", F.col("place") + F.zeroifnull("count")
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("reschedule_no > 0")


class LiveReasonModes(LiveTable):
    """The most frequent reason per activity and status. Only the first history row of each order is retained."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "live_reason_modes")
        self.first_rows = BatchTable(
            spark,
            self.folder,
            FIRST_ROWS,
            key=["numero_otm"],
            cluster_by=order_number_block(),
        )
        self.modes = StoredModes(spark, self.folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_maintenance_rows(stream_df).select(*FIRST_ROWS.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update each order's first row, and add every other new or displaced row to the reason counts exactly once."""
        stored_df = self.first_rows.read(
            before=batch_id, matching=batch_df.select("numero_otm").distinct()
        )
        candidates_df = stage(
            stored_df.unionByName(
                batch_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
            )
        )
        self.first_rows.write(
            batch_id,
            first_rows(candidates_df, *RULE_COLUMNS, "is_new").filter("is_new"),
        )
        self.modes.add_votes(batch_id, count_reason_votes(candidates_df))

    def read(self) -> DataFrame:
        return format_modes(self.modes.read())


def stream_reschedule_numbering(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Update the numbered reschedules in ``destination`` from new history rows and return them."""
    return LiveReschedules(spark, destination).catch_up(source, ORDER_HISTORY)


def stream_reason_modes(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Update the reason modes in ``destination`` from new history rows and return them."""
    return LiveReasonModes(spark, destination).catch_up(source, ORDER_HISTORY)
