"""Data skew helpers that balance task load, mainly by detecting groups too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_CHUNK_ROWS_SETTING = "spark.millwright.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 20_000
TASK_ROWS_SETTING = "spark.millwright.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Chunks are hash-partitioned, so there must be several per partition to balance the load.
CHUNKS_PER_PARTITION = 4
SAMPLES_PER_CHUNK = 100
SAMPLE_SEED = 17
MAX_COMMON_GROUPS = 500


@dataclass(frozen=True)
class HotGroups:
    """The skewed groups to split. They are estimated from a sample, which affects load balance but never results."""

    fingerprint: Column
    pieces: dict[int, int]
    piece_rows: float

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds_row(self) -> Column:
        """Return a predicate for whether a row belongs to a hot group."""
        return self.fingerprint.isin(*self.pieces)

    def piece_count(self) -> Column:
        """Return the number of chunks that a row's group is split into."""
        chunk_counts = F.create_map(
            *[F.lit(value) for entry in self.pieces.items() for value in entry]
        )
        return F.when(self.holds_row(), chunk_counts[self.fingerprint]).otherwise(1)


def get_min_chunk_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a group costs more than it saves."""
    return int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(
    df: DataFrame, *unique_columns: str, n_rows: int = 0
) -> DataFrame:
    """Spread rows across all shuffle partitions before work that is far more expensive than the input size suggests.

    If the work expands to ``n_rows`` rows, use enough partitions to target ``spark.millwright.taskRows`` in each.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return df.repartition(
        max(get_shuffle_partitions(spark), min_partitions), *unique_columns
    )


def find_hot_groups(df: DataFrame, group_by: Sequence[str]) -> HotGroups:
    """Find the groups of ``df`` that would overload a shuffle partition.

    The number of groups and chunks is bounded by the number of shuffle partitions, regardless of data size.
    """
    max_chunks = CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fingerprint = F.xxhash64(*group_by)
    group_sizes, _ = _estimate_largest_groups(df, fingerprint, max_chunks)
    chunk_rows = max(
        get_min_chunk_rows(df.sparkSession), sum(group_sizes.values()) / max_chunks
    )
    chunk_counts = {
        group: math.ceil(n_rows / chunk_rows)
        for group, n_rows in group_sizes.items()
        if n_rows > chunk_rows
    }
    return HotGroups(fingerprint, chunk_counts, chunk_rows)


def find_common_groups(df: DataFrame, group_by: Sequence[str]) -> tuple[Column, float]:
    """Return a predicate matching a bounded number of the largest groups, and their estimated share of all rows."""
    max_groups = max(
        MAX_COMMON_GROUPS,
        CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    fingerprint = f"xxhash64({', '.join(f'`{column}`' for column in group_by)})"
    group_sizes, total_rows = _estimate_largest_groups(
        df, F.expr(fingerprint), max_groups
    )
    if not group_sizes:
        return F.lit(False), 0.0
    return (
        F.expr(f"{fingerprint} IN ({', '.join(map(str, group_sizes))})"),
        sum(group_sizes.values()) / total_rows,
    )


def _estimate_largest_groups(
    df: DataFrame, fingerprint: Column, limit: int
) -> tuple[dict[int, float], float]:
    """Estimate the row counts of the ``limit`` largest groups, keyed by fingerprint, and the total row count."""
    fraction = min(1.0, SAMPLES_PER_CHUNK / get_min_chunk_rows(df.sparkSession))
    sample = df.sample(fraction=fraction, seed=SAMPLE_SEED).select(
        fingerprint.alias("fingerprint")
    )
    largest_groups = (
        sample.rollup("fingerprint")
        .count()
        .orderBy(F.desc("count"), "fingerprint")
        .take(limit + 1)
    )
    group_sizes = {
        group: sample_count / fraction for group, sample_count in largest_groups
    }
    total_rows = group_sizes.pop(None, 0.0)
    return group_sizes, total_rows
