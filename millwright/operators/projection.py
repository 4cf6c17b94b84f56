"""Helpers for adding expensive columns and small constant tables to a query plan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row at this point in the plan, regardless of downstream filters.

    Spark pushes a filter on a plain projected column down to the scan by inlining the column's expression.
    Text cleaning would then run twice, once before deduplication. A generator blocks this predicate pushdown.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def create_constant_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small table, such as a word list, via Arrow so that it has a known size and needs no Python workers."""
    return spark.createDataFrame(
        pa.table([list(values) for values in zip(*rows)], names=list(columns))
    )
