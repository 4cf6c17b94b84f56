"""Window functions over ordered groups of any size.

A plain window sorts each group in one task. Here a hot group is split into consecutive chunks, the window runs
on each chunk separately, and each chunk is then joined to one summary row carried over from the other chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millwright.operators.skew import SAMPLE_SEED, HotGroups, find_hot_groups

_POSITION = "_position"
_CHUNK = "_piece"
_SAMPLES_PER_BOUNDARY = 32
_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed in chunks.

    Attributes:
        value: The input expression for each row.
        scan: The window function, applied both to the rows of a chunk and to the chunk summaries of a group.
        summarize: Aggregates the values of a chunk, given their sort keys, into one value.
        merge: Combines the result within a row's chunk with the result over the other chunks.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_preceding(value: Column, start: int = 0) -> WindowMeasure:
    """Return ``start`` plus the sum of ``value`` over the preceding rows."""
    return _aggregate_preceding(
        value,
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry) + start,
    )


def row_number(start: int = 1) -> WindowMeasure:
    """Return the row number within the group as a 64-bit integer."""
    return sum_preceding(F.lit(1), start)


def max_preceding(value: Column) -> WindowMeasure:
    """Return the maximum ``value`` over the preceding rows, or null if there is none."""
    return _aggregate_preceding(value, F.max, F.greatest)


def min_preceding(value: Column) -> WindowMeasure:
    """Return the minimum ``value`` over the preceding rows, or null if there is none."""
    return _aggregate_preceding(value, F.min, F.least)


def lag(value: Column, ignore_nulls: bool = False) -> WindowMeasure:
    """Return the previous row's ``value``, or with ``ignore_nulls`` the nearest preceding non-null value."""
    return _offset_measure(value, "lag", F.max_by, ignore_nulls)


def lead(value: Column, ignore_nulls: bool = False) -> WindowMeasure:
    """Return the next row's ``value``, or with ``ignore_nulls`` the nearest following non-null value."""
    return _offset_measure(value, "lead", F.min_by, ignore_nulls)


def with_window_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column | str],
    same_rows: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over the rows of each group in the given order.

    Args:
        df: The input rows. They are read several times, so pass a stored or staged table.
        partition_by: The grouping columns.
        order: Sort keys that order a group's rows without ties, ascending with nulls first.
        same_rows: A stored table with exactly the rows of ``df`` and the grouping, sort and measure input
            columns. If given, it is read several times instead, and ``df`` is read once.
        measures: The measures, keyed by output column name.
    """
    same_rows = df if same_rows is None else same_rows
    hot_groups = find_hot_groups(same_rows, partition_by)
    if not hot_groups:
        group_window = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumns(
            {
                name: m.merge(m.scan(m.value, group_window), F.lit(None))
                for name, m in measures.items()
            }
        )

    assign_chunks = _build_range_chunker(same_rows, hot_groups, order)
    group_window = Window.partitionBy(*partition_by).orderBy(_CHUNK)
    carry_df = (
        assign_chunks(same_rows.filter(hot_groups.holds_row()))
        .groupBy(*partition_by, _CHUNK)
        .agg(
            *[
                m.summarize(m.value, F.col(_POSITION)).alias(name)
                for name, m in measures.items()
            ]
        )
        .select(
            F.struct(*partition_by, _CHUNK).alias("_carried_to"),
            F.struct(
                *[
                    m.scan(F.col(name), group_window).alias(name)
                    for name, m in measures.items()
                ]
            ).alias("_carried"),
        )
    )
    chunk_window = Window.partitionBy(*partition_by, _CHUNK).orderBy(*order)
    return (
        assign_chunks(df)
        .withColumns(
            {name: m.scan(m.value, chunk_window) for name, m in measures.items()}
        )
        # Safe to broadcast: one row per hot-group chunk, and at most a few chunks per shuffle partition.
        .join(
            F.broadcast(carry_df),
            F.struct(*partition_by, _CHUNK) == F.col("_carried_to"),
            "left",
        )
        .withColumns(
            {
                name: m.merge(F.col(name), F.col("_carried")[name])
                for name, m in measures.items()
            }
        )
        .drop(_POSITION, _CHUNK, "_carried_to", "_carried")
    )


def _aggregate_preceding(
    value: Column,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda values, window: aggregate(values).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda values, _sort_key: aggregate(values),
        merge,
    )


def _offset_measure(
    value: Column,
    function_name: str,
    boundary_agg: Callable[[Column, Column], Column],
    ignore_nulls: bool,
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this chunk.
    wrapped = F.struct(value.alias("value"))
    return WindowMeasure(
        F.when(value.isNotNull(), wrapped) if ignore_nulls else wrapped,
        lambda values, window: F.call_function(
            function_name, values, F.lit(1), F.lit(None), F.lit(ignore_nulls)
        ).over(window),
        lambda values, sort_key: boundary_agg(
            values, F.when(values.isNotNull(), sort_key)
        ),
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _build_range_chunker(
    df: DataFrame, hot_groups: HotGroups, order: Sequence[Column | str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a sort key and chunk index to hot-group rows, using evenly spaced range boundaries."""
    sort_key_expr = F.when(
        hot_groups.holds_row(), F.struct(hot_groups.fingerprint, *order)
    )
    keyed_df = df.withColumn(_POSITION, sort_key_expr)
    sample = keyed_df.sample(
        fraction=min(1.0, _SAMPLES_PER_BOUNDARY / hot_groups.piece_rows),
        seed=SAMPLE_SEED,
    )
    stride = int(min(_SAMPLES_PER_BOUNDARY, hot_groups.piece_rows))
    boundaries_df = sample.selectExpr(
        f"filter(sort_array(collect_list({_POSITION})), (p, i) -> (i + 1) % {stride} = 0) cuts"
    )
    boundaries_json, n_boundaries = boundaries_df.select(
        F.to_json("cuts", _MICROSECOND_JSON_OPTIONS), F.size("cuts")
    ).first()
    boundaries_type = boundaries_df.schema["cuts"].dataType.toNullable()
    boundaries = F.from_json(
        F.lit(boundaries_json), boundaries_type, _MICROSECOND_JSON_OPTIONS
    )

    def assign_chunks(input_df: DataFrame) -> DataFrame:
        # Binary search, unrolled into projections so that it is compiled with the scan.
        chunk, sort_key = F.col(_CHUNK), F.col(_POSITION)
        input_df = input_df.withColumns(
            {
                _POSITION: sort_key_expr.cast(boundaries_type.elementType),
                _CHUNK: F.lit(0),
            }
        )
        for power in reversed(range(n_boundaries.bit_length())):
            probe = chunk + 2**power
            input_df = input_df.withColumn(
                _CHUNK,
                F.when(
                    sort_key >= F.try_element_at(boundaries, probe), probe
                ).otherwise(chunk),
            )
        return input_df

    return assign_chunks
