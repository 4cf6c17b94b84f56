"""Per-group row and value selection, using map-side aggregation to reduce hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum microseconds from the epoch (158,000 years) for a timestamp and a 64-bit id to fit in one decimal.
_MAX_ABS_MICROS = 5 * 10**18


def first_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row of each group by ascending ``order_by``, plus any additional group ``aggregates``."""
    value_cols = [name for name in df.columns if name not in group_cols]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*group_cols)
        .agg(first_row, *aggregates)
        .select("*", "_first.*")
        .drop("_first")
    )


def earliest_id(timestamp_col: str, id_col: str) -> Column:
    """Build an aggregate for the 64-bit id with the earliest local timestamp (nulls last, smallest id on ties).

    Both are packed into one decimal. Unlike a struct it is fixed-width, so Spark can hash-aggregate without sorting.
    """
    # Unlike timestampdiff, subtraction does not convert local timestamps through the session time zone.
    elapsed = f"(`{timestamp_col}` - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    micros = f"coalesce({elapsed}, {_MAX_ABS_MICROS})"
    clamped = f"greatest(least({micros}, {_MAX_ABS_MICROS}), -{_MAX_ABS_MICROS}) + int(`{timestamp_col}` IS NULL)"
    packed = f"CAST({clamped} AS DECIMAL(19)) * {2**64} + `{id_col}`"
    return F.expr(f"CAST(pmod(min({packed}) + {2**63}, {2**64}) - {2**63} AS BIGINT)")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``rank_col``.

    Spark pushes down the limit and keeps only ``k`` rows per group in each task before the shuffle.
    """
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_col) <= k)


def standing(value_col: Column | str, count_col: Column | str) -> Column:
    """Build a struct sort key whose minimum is the most frequent value, breaking ties by the smallest value."""
    return F.named_struct(
        F.lit("deficit"), F.negative(count_col), F.lit("value"), value_col
    )


def mode_per_group(
    value_counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``mode``, ``mode_votes`` and ``total_votes`` from one row per group and value."""
    modes = value_counts.groupBy(*group_cols).agg(
        F.min(standing(value_col, count_col)).alias("_best"),
        F.sum(count_col).alias("total_votes"),
    )
    return modes.select(
        *group_cols,
        F.col("_best.value").alias("mode"),
        F.negative("_best.deficit").alias("mode_votes"),
        "total_votes",
    )


def global_sum(df: DataFrame, value_col: Column | str) -> Column:
    """Return the sum of ``value_col`` over ``df`` as a scalar subquery, usable in any expression."""
    return df.agg(F.sum(value_col)).scalar()
