"""A narrow projection of the history for numbering and imputation, stored separately to keep batch scans cheap.

Daily changes are few but scattered across orders, so indexing or clustering would allow little data skipping.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millwright.functions.text import blank_to_null
from millwright.plans.changes.merging import DELETE, FIRST_LOAD
from millwright.plans.reschedules.history import is_maintenance
from millwright.sources.batch_table import BatchTable
from millwright.sources.schemas import ORDER_PLANS, Table

_REASON = "motivo_no_cumplimiento"
_COLUMNS = (
    "src_id",
    "numero_otm",
    "fecha_inicio",
    "actividad",
    "estado_actividad",
    _REASON,
)
STAR_ROWS = Table(
    "star_rows", **{column: ORDER_PLANS.types[column] for column in _COLUMNS}
)


class StarRows(BatchTable):
    """The projected rows of maintenance orders, written in the same batches as the stored history."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, STAR_ROWS, key=["src_id"])

    def catch_up(self, history: BatchTable) -> None:
        """Copy missing batches from ``history``. Rows that no longer belong to a maintenance order become deletes."""
        for batch in range(self.next_batch(), history.next_batch()):
            rows = history.written_in(batch).withColumn(_REASON, blank_to_null(_REASON))
            is_upsert = ((F.col("op") != DELETE) & is_maintenance()).eqNullSafe(True)
            # Sorting an order's rows together compresses much better.
            rows = (
                rows.filter(is_upsert) if batch == FIRST_LOAD else rows
            ).sortWithinPartitions("numero_otm", "src_id")
            self.write(batch, rows, delete_where=~is_upsert)
