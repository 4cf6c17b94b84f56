"""Helpers for running vectorized NumPy and Arrow code in Spark tasks, on text batches of bounded byte size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    YearMonthIntervalType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from millwright.llm.arrays import lengths_to_offsets, run_start_mask
from millwright.workspace import distribute_package

# Intermediate arrays use roughly 30 times as much memory as the batch itself.
BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def slice_by_size(sizes: pa.Array, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose ``sizes``, excluding each slice's last row, sum to under ``limit``."""
    start_offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(start_offsets // limit)).tolist(),
        len(sizes),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def slice_texts(texts: pa.Array, limit: int = BATCH_BYTES) -> list[slice]:
    """Return contiguous slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts), limit)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying :func:`slice_texts` to its ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in slice_texts(batch["text"]))


def with_text_batch_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to each size-bounded batch of ``text``."""

    def apply_in_chunks(texts: pa.Array) -> Iterator[Columns]:
        return (
            func(texts[chunk].cast(pa.string()))
            for chunk in slice_texts(texts, batch_bytes)
        )

    return with_batch_columns(
        docs, F.col("text").cast("string"), apply_in_chunks, schema_ddl
    )


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to each batch of ``input_col``.

    ``func`` may yield its output in one or more chunks. Other columns stay in the JVM, and existing columns with
    the same name as an output column are overwritten.
    """
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in func(batch):
                yield _to_record_batch(columns, arrow_schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for filters on its output.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    struct_name = temp_column_name()
    output_cols = {name: F.col(struct_name)[name] for name in schema.names}
    return (
        df.withColumn(struct_name, batch_udf(input_col))
        .withColumns(output_cols)
        .drop(struct_name)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition and return the resulting rows."""
    distribute_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(columns, schema) for columns in func(batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    by: str,
    func: Callable[..., Columns],
    schema_ddl: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to the columns of each group, cogrouped with ``beside`` if given, and return the resulting rows.

    Each group is loaded into memory, so ``by`` must be a numeric key that distributes rows evenly, without skew.
    """
    distribute_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def apply_func(*groups: pa.Table) -> pa.Table:
        columns = [
            {name: group[name].combine_chunks() for name in group.column_names}
            for group in groups
        ]
        return pa.Table.from_batches([_to_record_batch(func(*columns), schema)])

    if beside is None:
        return df.groupBy(by).applyInArrow(lambda group: apply_func(group), schema_ddl)
    return (
        df.groupBy(by)
        .cogroup(beside.groupBy(by))
        .applyInArrow(lambda left, right: apply_func(left, right), schema_ddl)
    )


def arrow_compatible_type(dtype: DataType) -> DataType:
    """Return an Arrow-compatible type that values of ``dtype`` can be cast to and from without loss."""
    match dtype:
        case StructType():
            return StructType(
                [
                    StructField(f"_{i}", arrow_compatible_type(field.dataType))
                    for i, field in enumerate(dtype)
                ]
            )
        case ArrayType():
            return ArrayType(arrow_compatible_type(dtype.elementType))
        case MapType():
            return MapType(
                arrow_compatible_type(dtype.keyType),
                arrow_compatible_type(dtype.valueType),
            )
        case YearMonthIntervalType() | CalendarIntervalType() | StringType():
            return StringType()
    return dtype


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = []
    for field in schema:
        values = columns[field.name]
        arrays.append(
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
