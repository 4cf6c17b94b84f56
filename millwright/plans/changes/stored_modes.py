"""Update the reason modes incrementally from vote deltas to avoid a full recount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millwright.operators.imputation import GROUP_KEY, group_modes
from millwright.sources.batch_table import BatchTable
from millwright.sources.schemas import INT, LONG, TEXT, Table

_GROUP = {"level": INT, "group": ArrayType(TEXT)}
REASON_VOTES = Table("reason_votes", **_GROUP, reason=TEXT, votes=LONG)
REASON_MODES = Table(
    "reason_modes", **_GROUP, mode=TEXT, mode_votes=LONG, total_votes=LONG
)


class StoredModes:
    """Vote counts and the modes derived from them, stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.votes = BatchTable(spark, folder, REASON_VOTES, key=[*GROUP_KEY, "reason"])
        self.modes = BatchTable(spark, folder, REASON_MODES, key=GROUP_KEY)

    def add_votes(self, batch: int, vote_deltas: DataFrame) -> None:
        """Apply ``vote_deltas``, which may be negative, and recompute the modes of the affected groups."""
        self.votes.accumulate(batch, vote_deltas, votes=F.sum)
        affected_groups = self.votes.written_in(batch).select(*GROUP_KEY).distinct()
        vote_counts = self.votes.read(before=batch + 1, matching=affected_groups)
        self.modes.write(
            batch,
            group_modes(vote_counts, "reason"),
            delete_where=F.col("total_votes") == 0,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the mode of each group with at least one vote."""
        return self.modes.read(before)
