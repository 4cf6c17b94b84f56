"""Hierarchical mode imputation for missing categorical values.

The hierarchy is a list of grouping levels, ordered from most to least specific. Each level is a tuple of
string columns to group by. A row with a null in any of those columns is excluded from that level's
groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.grouping import mode_per_group
from millwright.operators.lookup import try_broadcast, large_long_tail_join
from millwright.workspace import stage

Levels = Sequence[Sequence[str]]
GROUP_KEY = ("level", "group")


def key_columns(levels: Levels) -> list[str]:
    """Return the distinct grouping columns across all levels."""
    return list(dict.fromkeys(key for keys in levels for key in keys))


def explode_group_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Explode each row into one row per group it belongs to, adding the 1-based ``level`` and the ``group`` key."""
    groups = []
    for level, keys in enumerate(levels, start=1):
        keys_not_null = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
        groups.append(
            F.struct(
                F.lit(level).alias("level"),
                F.when(keys_not_null, F.array(*keys)).alias("group"),
            )
        )
    return df.select("*", F.inline(F.array(*groups))).filter("`group` IS NOT NULL")


def tally_votes(
    counts: DataFrame, value_col: str, levels: Levels, weight_col: str
) -> DataFrame:
    """Count each non-null value per group as ``votes``, weighting input rows by ``weight_col``."""
    non_null_df = explode_group_levels(
        counts.filter(F.col(value_col).isNotNull()), levels
    )
    return non_null_df.groupBy(*GROUP_KEY, value_col).agg(
        F.sum(weight_col).alias("votes")
    )


def group_modes(value_counts: DataFrame, value_col: str) -> DataFrame:
    """Compute each group's ``mode``, ``mode_votes`` and ``total_votes`` from the output of :func:`tally_votes`."""
    return mode_per_group(value_counts, GROUP_KEY, value_col, "votes")


def select_level(
    groups: DataFrame, levels: Levels, level: int, *columns: Column | str
) -> DataFrame:
    """Filter a per-group table to one level and unpack the group key into its original columns."""
    keys = [
        F.col("group")[index].alias(key) for index, key in enumerate(levels[level - 1])
    ]
    return groups.filter(F.col("level") == level).select(*keys, *columns)


def fill_missing(
    df: DataFrame,
    value_col: str,
    levels: Levels,
    modes: DataFrame,
    *,
    within: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Impute nulls in ``value_col`` with the mode from the first level that has one for the row's group.

    Adds ``fill_level`` (0 if the value was already present, null if it is still missing) and ``votes``, the
    count of the imputed value in its group.

    Args:
        df: The input rows, all of which are preserved.
        value_col: The column to impute.
        levels: The levels that ``modes`` was computed for.
        modes: A stored or staged result of :func:`group_modes`.
        within: Additional join keys between ``df`` and ``modes``, such as a period.
        keys_like: A DataFrame with roughly the same groups as ``df`` that is cheaper to sample.
    """
    observed = F.struct(
        F.col(value_col).alias("mode"),
        F.lit(0).alias("level"),
        F.lit(None).cast("long").alias("mode_votes"),
    )
    pending = df.withColumn("_fill", F.when(F.col(value_col).isNotNull(), observed))
    resolved_dfs = []
    was_shuffled = False
    for level, keys in enumerate(levels, start=1):
        level_modes = select_level(
            modes,
            levels,
            level,
            *within,
            F.struct("mode", "level", "mode_votes").alias("_offer"),
        )
        if (broadcast_modes := try_broadcast(level_modes)) is not None:
            joined = pending.join(broadcast_modes, [*keys, *within], "left")
        else:
            # Rows that already have a value bypass the shuffle. Splitting them off scans the input twice.
            pending = stage(pending) if was_shuffled else pending
            was_shuffled = True
            resolved_dfs.append(pending.filter("_fill IS NOT NULL"))
            joined = large_long_tail_join(
                pending.filter("_fill IS NULL"),
                level_modes,
                [*keys, *within],
                keys_like,
            )
        pending = joined.withColumn("_fill", F.coalesce("_fill", "_offer")).drop(
            "_offer"
        )
    return reduce(DataFrame.unionByName, resolved_dfs, pending).select(
        *[name for name in df.columns if name != value_col],
        F.col("_fill.mode").alias(value_col),
        F.col("_fill.level").alias("fill_level"),
        F.col("_fill.mode_votes").alias("votes"),
    )
