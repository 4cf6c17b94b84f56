"""Gapless global row numbering for ranks and surrogate keys."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.workspace import stage

# The bits of monotonically_increasing_id that hold the row offset within a partition.
_PARTITION_OFFSET_MASK = 2**33 - 1


def number_rows(
    df: DataFrame,
    output_column: str,
    order: Sequence[Column | str],
    start: int = 1,
    **running_totals: str,
) -> DataFrame:
    """Add consecutive row numbers as ``output_column``. The result is staged.

    The table is range-partitioned and sorted, and each partition is offset by the totals of the preceding ones.
    Only one summary row per shuffle partition is collected to the driver.

    Args:
        df: The rows to number.
        output_column: The name of the new column.
        order: The sort order, which must have no ties.
        start: The first row number.
        running_totals: Additional columns, each the inclusive cumulative sum of a non-null integer column.
    """
    row_offset = F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = stage(
        sorted_df.withColumns({"_range": F.spark_partition_id(), "_place": row_offset})
    )
    totals_df = sorted_df.groupBy("_range").agg(
        F.count("*"), *map(F.sum, running_totals.values())
    )
    partition_totals = {row[0]: row[1:] for row in totals_df.collect()}

    def get_partition_offset(measure_index: int) -> Column:
        totals = [
            (
                partition_totals[partition_id][measure_index]
                if partition_id in partition_totals
                else 0
            )
            for partition_id in range(max(partition_totals, default=0))
        ]
        return F.from_json(
            F.lit(json.dumps([0, *accumulate(totals)])), "ARRAY<BIGINT>"
        )[F.col("_range")]

    new_columns = {output_column: get_partition_offset(0) + F.col("_place") + start}
    for measure_index, (name, column) in enumerate(running_totals.items(), start=1):
        new_columns[name] = get_partition_offset(measure_index) + F.sum(column).over(
            Window.partitionBy("_range").orderBy("_place")
        )
    return sorted_df.withColumns(new_columns).drop("_range", "_place")


def build_new_dimension_rows(
    dimension_df: DataFrame,
    incoming_df: DataFrame,
    natural_key: str,
    id_column: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the incoming rows missing from the dimension, with surrogate keys continuing from its maximum id.

    ``incoming_df`` must already be deduplicated.
    """
    max_id = dimension_df.agg(F.max(id_column)).first()[0] or 0
    new_df = incoming_df.join(
        dimension_df.select(natural_key), natural_key, "left_anti"
    )
    return number_rows(new_df, id_column, order, start=max_id + 1)
