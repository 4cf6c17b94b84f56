"""Shards of equal row counts, clustered along a Hilbert curve for data skipping on multiple filter columns.

Each dimension is quantized by rank, the cells are indexed along the curve, and the sorted rows are split into
shards. A shard set is a directory with three tables: ``rows`` (partitioned by shard), ``schema`` (empty) and
``manifest`` (per-file min/max of each dimension). The manifest is written last, so partial writes are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.arrays import list_to_numpy
from millwright.llm.batches import (
    Columns,
    column_named,
    temp_column_name,
    with_batch_columns,
)
from millwright.operators.numbering import number_rows
from millwright.operators.skew import find_hot_groups, get_shuffle_partitions
from millwright.workspace import stage, staging_scope

# Per-row overhead in a sort, excluding the row's values.
_ROW_OVERHEAD_BYTES = 128


def write_shards(
    df: DataFrame,
    path: str,
    dimensions: Sequence[str],
    ties: Sequence[str],
    n_shards: int,
    bits: int = 8,
    row_bytes: Column | None = None,
) -> None:
    """Write ``df`` as a new shard set, adding ``hilbert_index``, ``shard`` and a consecutive ``slot`` per shard.

    Shard row counts differ by at most one, even when many rows share dimension values. Nulls sort first. Duplicate
    rows get distinct slots, some shards are empty if there are fewer rows than shards, and added columns replace
    existing ones of the same name. Full rows are shuffled once and written once.

    Args:
        df: The rows to write. Must be deterministic, as it is evaluated twice.
        path: Output directory. Must not already contain a shard set.
        dimensions: Clustering columns that readers filter on, of any orderable type.
        ties: Tiebreaker columns within a cell. Rows with the same first tiebreaker are adjacent. The last should be
            an id: if one value has too many rows for a single task, all rows are first staged with unique ids.
        n_shards: The number of shards.
        bits: Each dimension is split into at most ``2 ** bits`` ranges with roughly equal row counts.
        row_bytes: Estimated row size, with null treated as 0. Clustering can place large rows together, so the sort
            partitions are balanced by bytes. Does not affect shard or slot assignment.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "at least one shard and dimension are needed, and all dimensions must fit into 63 bits"
        )
    spark = df.sparkSession
    n_partitions = get_shuffle_partitions(df.sparkSession)
    tiebreak_col, key_col, range_col, partition_col, rank_col, weight_col = (
        temp_column_name() for _ in range(6)
    )
    df = df.withColumn(
        tiebreak_col,
        F.concat(*[_to_padded_hex(F.xxhash64(column_named(name))) for name in ties]),
    )
    if find_hot_groups(
        df.select(column_named(ties[-1]).alias(tiebreak_col)), [tiebreak_col]
    ):
        df = stage(
            df.withColumn(
                tiebreak_col,
                F.concat(tiebreak_col, _to_padded_hex(F.monotonically_increasing_id())),
            )
        )

    with staging_scope(spark):
        row_weight = (
            F.greatest(F.lit(row_bytes).cast("long"), F.lit(0)) + _ROW_OVERHEAD_BYTES
        )
        projected = stage(
            df.select(
                tiebreak_col,
                row_weight.alias(weight_col),
                *map(column_named, dimensions),
            )
        )
        n_rows, n_bytes = (
            total or 1
            for total in projected.agg(F.count("*"), F.sum(weight_col)).first()
        )
        cells = [
            _build_range_partitioner(projected, name, 2**bits, F.lit(1), n_rows)(
                column_named(name)
            )["number"]
            for name in dimensions
        ]

        def with_sort_key(input_df: DataFrame) -> DataFrame:
            indexed = with_batch_columns(
                input_df,
                F.array(*cells),
                partial(_compute_hilbert_indexes, len(cells), bits),
                "hilbert_index long",
            )
            return indexed.withColumn(
                key_col, F.concat(_to_padded_hex(F.col("hilbert_index")), tiebreak_col)
            )

        partitioner = _build_range_partitioner(
            with_sort_key(projected), key_col, n_partitions, F.col(weight_col), n_bytes
        )

    bucketed = (
        with_sort_key(df)
        .withColumn(range_col, partitioner(F.col(key_col)))
        .withColumn(partition_col, F.col(range_col)["number"])
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    sharded = (
        bucketed.repartitionById(n_partitions, partition_col)
        .withColumn(rank_col, F.col(range_col)["rows_before"] + local_rank)
        .withColumn("shard", F.expr(f"int({rank_col} * {n_shards} div {n_rows})"))
        .withColumn(
            "slot",
            F.expr(
                f"{rank_col} - (bigint(shard) * {n_rows} + {n_shards - 1}) div {n_shards}"
            ),
        )
        .drop(tiebreak_col, key_col, range_col, partition_col, rank_col)
    )
    sharded.limit(0).write.parquet(f"{path}/schema")
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(f"{path}/rows", partitionBy="shard", compression="zstd")

    written = spark.read.schema(sharded.schema).parquet(f"{path}/rows")
    min_values, max_values = (
        F.struct(*[agg_fn(column_named(name)).alias(name) for name in dimensions])
        for agg_fn in (F.min, F.max)
    )
    by_file = written.withColumn(
        key_col, F.substring_index(F.input_file_name(), "/", -2)
    ).groupBy(key_col, "shard")
    manifest = by_file.agg(F.count("*"), min_values, max_values).toDF(
        "file", "shard", "n_rows", "lows", "highs"
    )
    manifest.coalesce(1).write.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession,
    path: str,
    bounds: Mapping[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Read a shard set, optionally filtering its dimensions to the inclusive ranges in ``bounds``.

    Files are pruned using the manifest's min/max statistics.
    """
    bounds = bounds or {}
    manifest, empty_df = spark.read.parquet(f"{path}/manifest"), spark.read.parquet(
        f"{path}/schema"
    )
    for name, (low, high) in bounds.items():
        manifest = manifest.filter(
            (F.col("lows")[name] <= high) & (F.col("highs")[name] >= low)
        )
    data_paths = (
        [f"{path}/rows/{row.file}" for row in manifest.select("file").collect()]
        if bounds
        else [f"{path}/rows"]
    )
    df = (
        spark.read.schema(empty_df.schema)
        .option("basePath", f"{path}/rows")
        .parquet(*data_paths)
        if data_paths
        else empty_df
    )
    for name, (low, high) in bounds.items():
        df = df.filter(column_named(name).between(low, high))
    return df.select(*map(column_named, empty_df.columns))


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates (Skilling, "Programming the Hilbert curve")."""
    axes = cells.T.astype(np.int64, order="C")
    for level in reversed(range(1, bits)):
        lower_bits = 2**level - 1
        for axis in axes:
            is_upper_half = (axis >> level & 1) == 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(is_upper_half, lower_bits, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the index's Gray code.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _compute_hilbert_indexes(
    n_dimensions: int, bits: int, cells: pa.Array
) -> Iterator[Columns]:
    yield {
        "hilbert_index": hilbert_index(
            list_to_numpy(cells)[1].reshape(-1, n_dimensions), bits
        )
    }


def _build_range_partitioner(
    df: DataFrame, col_name: str, n_ranges: int, weight: Column, total_weight: int
) -> Callable[[Column], Column]:
    """Split a column's values into ranges with roughly equal sums of ``weight``.

    Returns a function that maps a value to its range, as a struct of ``number`` and ``rows_before``. A value heavy
    enough to span several ranges is assigned to the first, and the other range numbers are unused.
    """
    value_counts = df.groupBy(column_named(col_name).alias("value")).agg(
        F.count("*").alias("n"), F.sum(weight).alias("load")
    )
    ranked = number_rows(
        value_counts, "place", ["value"], n_through="n", load_through="load"
    )
    range_id = F.expr(
        f"int(CAST(load_through - load AS DECIMAL(19)) * {n_ranges} div {total_weight})"
    ).alias("number")
    ranges = ranked.groupBy(range_id).agg(
        F.expr("min(n_through - n) AS rows_before"), F.min("value").alias("first")
    )
    sorted_ranges = ranges.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("ranges")
    )
    boundaries = F.from_json(
        F.lit(sorted_ranges.select(F.to_json("ranges")).first()[0]),
        sorted_ranges.dtypes[0][1],
    )
    steps = F.lit([2**power for power in reversed(range(n_ranges.bit_length()))])

    def find_range(value: Column) -> Column:
        def binary_search_step(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step)["first"] <= value, index + step
            ).otherwise(index)

        return F.get(boundaries, F.aggregate(steps, F.lit(0), binary_search_step))

    return find_range


def _to_padded_hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")
