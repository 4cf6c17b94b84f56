"""Integer pair counts, packed hundreds to a row to avoid shuffling one row per pair."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    factorize,
    run_start_mask,
)
from millwright.llm.batches import Columns, map_partitions, slice_by_size

# Maximum number of rows a batch of entries is packed into, so rows stay large regardless of the bucket count.
MAX_ROUTES = 4096

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ENTRIES_PER_BATCH = 2**20
# Values are packed as uint16. This sentinel marks one stored as int64 in the matching `large_*` column instead.
_OVERFLOW_SENTINEL = 2**16 - 1


class PairCounts(NamedTuple):
    """Parallel arrays of integer pairs and their counts. All values are non-negative."""

    firsts: np.ndarray
    seconds: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[PairCounts]) -> PairCounts:
        """Concatenate the entries of all ``chunks``."""
        return cls(*map(np.concatenate, zip(*chunks)))

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch | Columns) -> PairCounts:
        """Decode rows packed by a :class:`BucketPartitioner`."""
        columns = []
        for name in cls._fields:
            columns.append(
                values := binary_to_numpy(batch[name])[1].view("<u2").astype(np.int64)
            )
            values[values == _OVERFLOW_SENTINEL] = binary_to_numpy(
                batch[f"large_{name}"]
            )[1].view("<i8")
        return cls(*columns)

    def take(self, indexer: np.ndarray | slice) -> PairCounts:
        """Select entries by index array, boolean mask or slice."""
        return PairCounts(*(column[indexer] for column in self))

    def summed(self) -> PairCounts:
        """Sum the counts per pair. Pairs with the same first element are adjacent in the result."""
        pair_keys = factorize(self.firsts) << 32 | factorize(self.seconds)
        order = np.argsort(pair_keys)
        run_starts = np.flatnonzero(run_start_mask(pair_keys[order]))
        return self.take(order[run_starts])._replace(
            counts=np.add.reduceat(self.counts[order], run_starts)
        )


PACKED_SCHEMA = "bucket int, " + ", ".join(
    f"{name} binary, large_{name} binary" for name in PairCounts._fields
)


def unpack_pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[PairCounts]:
    """Decode packed rows into chunks of bounded size."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["counts"]), 2 * _ENTRIES_PER_BATCH
        ):
            yield PairCounts.unpacked(batch[row_slice])


@dataclass(frozen=True)
class BucketPartitioner:
    """Hash-partitions entries into buckets by their first element, or by both elements if ``by_pair`` is set."""

    n_buckets: int
    by_pair: bool = False
    n_routes: int = MAX_ROUTES

    def pack(self, pair_counts: PairCounts) -> Columns:
        """Pack entries into ``PACKED_SCHEMA`` rows by route. Call :meth:`deliver` to assign their final buckets."""
        return _pack_pair_counts(
            pair_counts, (self._buckets(pair_counts) % self.n_routes).astype(np.uint16)
        )

    def deliver(self, packed_df: DataFrame) -> DataFrame:
        """Return packed rows with their final ``bucket``. Requires an extra shuffle if buckets share a route."""
        if self.n_buckets <= self.n_routes:
            return packed_df

        def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                _pack_pair_counts(chunk, self._buckets(chunk))
                for chunk in unpack_pair_counts(batches)
            )

        salt = F.pmod(F.hash("firsts"), self.n_buckets // self.n_routes)
        return map_partitions(
            packed_df.repartition("bucket", salt).sortWithinPartitions("bucket"),
            split_by_bucket,
            PACKED_SCHEMA,
        )

    def _buckets(self, pair_counts: PairCounts) -> np.ndarray:
        hashes = pair_counts.firsts.astype(np.uint64) * _HASH_MULTIPLIER
        if self.by_pair:
            hashes = (hashes ^ pair_counts.seconds.astype(np.uint64)) * _HASH_MULTIPLIER
        return ((hashes >> 32) * self.n_buckets >> 32).astype(np.uint32)


def _pack_pair_counts(pair_counts: PairCounts, buckets: np.ndarray) -> Columns:
    order = np.argsort(buckets, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(buckets[order])), len(order))
    columns = {"bucket": buckets[order[offsets[:-1]]].astype(np.int32)}
    for name, values in zip(PairCounts._fields, pair_counts.take(order)):
        overflow = np.flatnonzero(values >= _OVERFLOW_SENTINEL)
        columns[name] = numpy_to_binary(
            2 * offsets, np.minimum(values, _OVERFLOW_SENTINEL).astype("<u2")
        )
        columns[f"large_{name}"] = numpy_to_binary(
            8 * np.searchsorted(overflow, offsets), values[overflow].astype("<i8")
        )
    return columns
