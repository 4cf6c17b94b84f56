"""Exact substring deduplication: remove spans that appear in an earlier document, using fixed-block anchors.

Each document is split into blocks of half a window, called anchors. Any duplicated window contains at least one
complete anchor, so three steps find every duplicate span:

1. Probe the anchor hashes with the hash of the block starting at every word in the corpus.
2. Group each block's hits, along with their surrounding words, and extend them word by word. This compares the
   actual words, so hash collisions cost time but never change the result.
3. Merge the extensions. The anchors in a duplicate span are contiguous, so their extensions overlap and cover it.

Hits are never compared pairwise: all hits of a block are extended together by splitting the group where words differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from millwright.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    count_per_segment,
    ranges_to_mask,
    list_to_numpy,
    factorize,
    numpy_to_list,
    lengths_to_offsets,
    ragged_range,
    run_start_mask,
)
from millwright.llm.batches import (
    BATCH_BYTES,
    Columns,
    column_named,
    map_groups,
    map_partitions,
    arrow_compatible_type,
    slice_texts,
)
from millwright.llm.words import SPANS_TYPE, Words
from millwright.operators.skew import CHUNKS_PER_PARTITION, get_shuffle_partitions
from millwright.workspace import stage_with_ids

# `sender` is 2 * chunk id for probe keys and 2 * chunk id + 1 for anchor keys.
_KEYS_SCHEMA = "route int, sender int, keys binary"
_PARTS_SCHEMA = "part int, keys binary, senders binary"
_HITS_SCHEMA = "chunk int, keys array<long>, crowded array<boolean>"
_CONTEXTS_SCHEMA = (
    "bucket int, chunk int, context int, holder long, lead int, words binary"
)
_EXTENTS_SCHEMA = "chunk int, context int, start int, end int"
_OUTPUT_COLUMN_TYPES = {
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": SPANS_TYPE,
}

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_OVERHEAD_BYTES = 32
# A chunk emits each key once, plus one entry per this many additional probes, so that hot keys can be detected.
_PROBES_PER_ENTRY = 8
# Cap the number of routes (key shuffle partitions) so that packed rows stay large regardless of the chunk count.
_MAX_ROUTES = 8192
# Minimum size of a route's key space per byte of text it covers, which keeps false positives rare.
_KEYS_PER_BYTE = 64
_ENTRIES_PER_BATCH = 2**19

Rows = Mapping[str, pa.Array]


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = 13,
    *,
    chunk_bytes: int = BATCH_BYTES,
    crowd: int = 400,
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` or more words also found in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and all other text is preserved byte for byte. Adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans``, the half-open word ranges covered by the maximal duplicate spans.

    Null text stays null. Rows with the same ``doc_id`` are not deduplicated against each other, and rows with a null
    id are excluded from matching. Other columns of any type pass through, unless an added column has the same name.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        window: Minimum length of a duplicate span, in words.
        chunk_bytes: Approximate bytes of text a task processes at a time. Does not affect the result.
        crowd: Hot-key threshold. Blocks emitted more often are spread across tasks. Does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    passthrough_schema = docs.drop("text").schema.toNullable()
    packed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.struct(*map(column_named, passthrough_schema.names))
        .cast(arrow_compatible_type(passthrough_schema))
        .alias("others"),
    )
    chunks, n_chunks, n_bytes = _assign_chunks(packed_docs, chunk_bytes)
    n_routes = min(get_shuffle_partitions(docs.sparkSession), _MAX_ROUTES)
    key_bytes = min(
        6, math.ceil((_KEYS_PER_BYTE * n_bytes // n_routes + 1).bit_length() / 8)
    )
    search = _DuplicateSpanSearch(window, n_chunks, n_routes, key_bytes, crowd)

    # All three passes group the exact same DataFrame so that they reuse a single shuffle of the text.
    routes = map_groups(chunks, "chunk", search.index, _KEYS_SCHEMA).repartitionById(
        n_routes, "route"
    )
    parts = map_partitions(routes, search.divide, _PARTS_SCHEMA).sortWithinPartitions(
        "part"
    )
    hits = map_partitions(parts, search.probe, _HITS_SCHEMA)
    contexts = map_groups(
        chunks, "chunk", search.contexts, _CONTEXTS_SCHEMA, beside=hits
    )
    # Use empty arrays because Spark takes quadratic time to convert consecutive null arrays to Arrow.
    empty_hit_cols = {
        name: F.array().cast(hits.schema[name].dataType) for name in ("keys", "crowded")
    }
    extents = map_groups(
        contexts, "bucket", search.extend, _EXTENTS_SCHEMA
    ).withColumns(empty_hit_cols)
    matches = hits.unionByName(extents, allowMissingColumns=True)
    output_schema = ", ".join(
        [
            chunks.select("others", "text").schema.toDDL(),
            *map(" ".join, _OUTPUT_COLUMN_TYPES.items()),
        ]
    )
    deduplicated = map_groups(
        chunks, "chunk", search.cut, output_schema, beside=matches
    )

    retained_names = [
        name for name in docs.columns if name.lower() not in _OUTPUT_COLUMN_TYPES
    ]
    retained_cols = [
        (
            F.col("others").cast(passthrough_schema)[name].alias(name)
            if name in passthrough_schema.names
            else name
        )
        for name in retained_names
    ]
    return deduplicated.select(*retained_cols, *_OUTPUT_COLUMN_TYPES)


def _assign_chunks(df: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int, int]:
    """Assign each row to a ``chunk`` of about ``chunk_bytes``. Return the rows, chunk count and total bytes."""
    row_hash = F.xxhash64("doc_id", "text")
    size = F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES
    sizes_by_hash = df.groupBy(row_hash).agg(
        F.sum(size).alias("size"), (F.sum(size) - F.max(size)).alias("repeated")
    )
    total_bytes, max_duplicate_bytes = (
        value or 0
        for value in sizes_by_hash.agg(F.sum("size"), F.max("repeated")).first()
    )
    if max_duplicate_bytes > chunk_bytes:
        # Splitting identical rows deterministically across task retries requires materialized ids.
        df = stage_with_ids(df)
        row_hash = F.xxhash64("id")
    n_chunks = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(total_bytes / chunk_bytes)
    )
    return (
        df.select(
            F.pmod(row_hash, F.lit(n_chunks)).cast("int").alias("chunk"), "*"
        ).drop("id"),
        n_chunks,
        total_bytes,
    )


class _HashedBlocks(NamedTuple):
    """The block starting at each word of a chunk. A key is a route id followed by the low bytes of the block hash."""

    words: Words
    doc_ids: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    is_anchor: np.ndarray


class _HitContexts(NamedTuple):
    """The word range around each hit. ``lead`` words precede the block; identical ranges share a ``context`` id."""

    starts: np.ndarray
    lengths: np.ndarray
    lead: np.ndarray
    address: np.ndarray
    doc_ids: np.ndarray
    context: np.ndarray


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    window: int
    n_chunks: int
    n_routes: int
    key_bytes: int
    crowd: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def flank(self) -> int:
        return self.window - self.block

    def index(self, docs: Rows) -> Columns:
        """Emit a chunk's anchor keys and probe keys, packed into one row of each per route."""
        blocks = self._blocks(docs)
        anchors = np.sort(blocks.keys[blocks.is_anchor])
        anchors = anchors[run_start_mask(anchors)]
        # An anchor key is also a probe only if a second document contains it. Repeats within a document are not hits.
        anchor_indices = _lookup_indices(blocks.keys, pa.array(anchors))
        is_probe = anchor_indices < 0
        matched = np.flatnonzero(anchor_indices >= 0)
        doc_indices = blocks.words.owners[blocks.starts[matched]]
        is_probe[matched] = (
            doc_indices
            > _min_per_group(anchor_indices[matched], doc_indices)[
                anchor_indices[matched]
            ]
        )
        probes = np.sort(blocks.keys[is_probe])
        emit_mask = run_start_mask(probes)
        emit_mask[::_PROBES_PER_ENTRY] = True
        keys = np.concatenate([anchors, probes[emit_mask]])
        routes = keys >> 8 * self.key_bytes
        is_row_start = run_start_mask(routes)
        is_row_start[len(anchors) : len(anchors) + 1] = True
        row_starts = np.flatnonzero(is_row_start)
        packed = np.ascontiguousarray(
            keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : self.key_bytes]
        )
        return {
            "route": routes[row_starts],
            "sender": 2 * docs["chunk"][0].as_py() + (row_starts < len(anchors)),
            "keys": numpy_to_binary(
                self.key_bytes * np.append(row_starts, len(keys)), packed.ravel()
            ),
        }

    def divide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Hash-partition a route's stream of keys into parts that each have about as many keys as a chunk."""
        n_parts = math.ceil(self.n_chunks / self.n_routes)
        sliced_batches = (
            batch[rows]
            for batch in batches
            for rows in slice_texts(batch["keys"], _ENTRIES_PER_BATCH)
        )
        for keys, senders in _coalesce_batches(map(self._unpacked, sliced_batches)):
            part_ids = (keys % n_parts).astype(np.min_scalar_type(n_parts))
            order, offsets = _sort_into_runs(part_ids)
            yield {
                "part": part_ids[order[offsets[:-1]]],
                "keys": numpy_to_binary(8 * offsets, keys[order]),
                "senders": numpy_to_binary(4 * offsets, senders[order]),
            }

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each chunk's keys that match an anchor and occur more than once. Input must be sorted by part."""
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(_sort_into_runs(batch["part"].to_numpy())[1])
        )
        parts = (
            pa.concat_batches(list(part_runs))
            for _, part_runs in groupby(runs, lambda run: run["part"][0].as_py())
        )
        for chunk_ids, keys, is_hot in _coalesce_batches(map(self._probe_part, parts)):
            order, offsets = _sort_into_runs(chunk_ids)
            yield {
                "chunk": chunk_ids[order[offsets[:-1]]],
                "keys": numpy_to_list(offsets, keys[order]),
                "crowded": numpy_to_list(offsets, is_hot[order]),
            }

    def contexts(self, docs: Rows, matches: Rows) -> Columns:
        """Return a chunk's distinct hit contexts, each with the chunk's smallest ``doc_id`` that contains it."""
        blocks = self._blocks(_sort_deterministically(docs))
        hits = self._hits(blocks, matches)
        context_ids, first_indices = np.unique(hits.context, return_index=True)
        lengths = hits.lengths[first_indices]
        words = blocks.words.distinct.take(
            blocks.words.ids[ragged_range(hits.starts[first_indices], lengths)]
        )
        return {
            "bucket": hits.address[first_indices]
            % np.uint64(CHUNKS_PER_PARTITION * self.n_chunks),
            "chunk": pa.repeat(docs["chunk"][0], len(first_indices)),
            "context": context_ids,
            "holder": _min_per_group(hits.context, hits.doc_ids),
            "lead": hits.lead[first_indices],
            "words": pc.binary_join(
                numpy_to_list(lengths_to_offsets(lengths), words),
                pa.scalar(b" ", words.type),
            ),
        }

    def extend(self, contexts: Rows) -> Columns:
        """Extend each context's block and return the word range that duplicates an earlier document."""
        words = Words(contexts["words"].cast(pa.binary()).view(pa.string()))
        lead = contexts["lead"].to_numpy()
        columns = self._aligned(words, words.offsets[:-1], words.counts, lead)
        block_groups = reduce(
            _refine_groups,
            columns[self.flank : self.window],
            np.zeros(len(lead), np.int64),
        )
        left_groups = list(
            accumulate(
                reversed(columns[: self.flank]), _refine_groups, initial=block_groups
            )
        )
        right_groups = accumulate(
            columns[self.window :], _refine_groups, initial=block_groups
        )

        doc_ids = contexts["holder"].to_numpy()
        is_duplicate = np.zeros((self.flank + 1, len(lead)), bool)
        for shift, (left, right) in enumerate(zip(reversed(left_groups), right_groups)):
            window_groups = _refine_groups(left, right)
            is_full_window = (columns[shift] > 0) & (
                columns[shift + self.window - 1] > 0
            )
            is_duplicate[shift] = is_full_window & (
                _min_per_group(window_groups, doc_ids)[window_groups] < doc_ids
            )
        matched = np.flatnonzero(is_duplicate.any(axis=0))
        return {
            "chunk": contexts["chunk"].take(matched),
            "context": contexts["context"].take(matched),
            "start": lead[matched]
            - self.flank
            + is_duplicate[:, matched].argmax(axis=0),
            "end": lead[matched]
            + self.window
            - is_duplicate[::-1, matched].argmax(axis=0),
        }

    def cut(self, docs: Rows, matches: Rows) -> Columns:
        """Remove the duplicate spans from a chunk's documents."""
        docs = _sort_deterministically(docs)
        blocks = self._blocks(docs)
        words = blocks.words
        hits = self._hits(blocks, matches)
        extents = np.zeros((2, hits.context.max(initial=-1) + 1), np.int64)
        context_ids, *bounds = (
            matches[name].drop_null().to_numpy() for name in ("context", "start", "end")
        )
        extents[:, context_ids] = bounds
        # Extents apply to the first document containing a context. In later ones, the entire context is a duplicate.
        is_later_doc = (
            hits.doc_ids > _min_per_group(hits.context, hits.doc_ids)[hits.context]
        )
        starts, ends = np.where(
            is_later_doc,
            [np.zeros_like(hits.lengths), hits.lengths],
            extents[:, hits.context],
        )
        removal_mask = ranges_to_mask(
            hits.starts + starts, hits.starts + ends, len(words)
        )
        spans, remaining_text = words.cut(removal_mask)
        return {
            "others": docs["others"],
            "text": remaining_text,
            "n_words": words.counts,
            "n_removed": count_per_segment(removal_mask, words.offsets),
            "removed_spans": spans,
        }

    def _unpacked(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        offsets, packed = binary_to_numpy(batch["keys"])
        lengths = np.diff(offsets) // self.key_bytes
        keys = np.zeros((len(packed) // self.key_bytes, 8), np.uint8)
        keys[:, : self.key_bytes] = packed.reshape(-1, self.key_bytes)
        routes = np.repeat(
            batch["route"].to_numpy().astype(np.int64) << 8 * self.key_bytes, lengths
        )
        return routes | keys.ravel().view("<i8"), np.repeat(
            batch["sender"].to_numpy(), lengths
        )

    def _probe_part(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = binary_to_numpy(batch["keys"])[1].view(np.int64)
        senders = binary_to_numpy(batch["senders"])[1].view(np.int32)
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        order = order[~(is_run_start & np.roll(is_run_start, -1))]
        keys, senders = keys[order], senders[order]
        group_ids = np.cumsum(run_start_mask(keys)) - 1
        hits = np.flatnonzero(np.bincount(group_ids, senders & 1)[group_ids])
        return (
            senders[hits] >> 1,
            keys[hits],
            np.bincount(group_ids)[group_ids[hits]] > self.crowd,
        )

    def _blocks(self, docs: Rows) -> _HashedBlocks:
        words = Words(docs["text"])
        vocabulary = words.distinct.to_numpy(zero_copy_only=False)
        word_hashes = np.pad(
            np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[words.ids],
            (0, self.block),
        )
        hashes = np.zeros(len(words), np.uint64)
        for shift in range(self.block):
            hashes *= _HASH_MULTIPLIER
            hashes += word_hashes[shift : shift + len(words)]

        is_eligible = (words.counts >= self.window) & docs[
            "doc_id"
        ].is_valid().to_numpy(zero_copy_only=False)
        n_blocks = np.where(is_eligible, words.counts - self.block + 1, 0)
        starts = ragged_range(words.offsets[:-1], n_blocks)
        is_anchor = (starts - np.repeat(words.offsets[:-1], n_blocks)).astype(
            np.uint32
        ) % self.block == 0
        block_hashes = hashes[starts]
        key_bits = 8 * self.key_bytes
        keys = (
            (block_hashes >> 48) * self.n_routes >> 16 << key_bits
            | block_hashes & 2**key_bits - 1
        ).view(np.int64)
        return _HashedBlocks(
            words,
            docs["doc_id"].fill_null(0).to_numpy(),
            hashes,
            starts,
            keys,
            is_anchor,
        )

    def _hits(self, blocks: _HashedBlocks, matches: Rows) -> _HitContexts:
        words = blocks.words
        key_indices = _lookup_indices(blocks.keys, matches["keys"].flatten())
        positions = blocks.starts[key_indices >= 0]
        hot_flags = list_to_numpy(matches["crowded"])[1][key_indices[key_indices >= 0]]
        doc_indices = words.owners[positions]
        min_starts = np.maximum(positions - self.flank, words.offsets[doc_indices])
        max_starts = np.minimum(positions, words.offsets[doc_indices + 1] - self.window)
        window_starts = np.flatnonzero(
            ranges_to_mask(min_starts, max_starts + 1, len(words))
        )

        # Identical windows contain the same hits, so only the hit with the smallest hash is extended per window.
        priority = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
        is_hot = np.zeros(len(words), bool)
        priority[positions], is_hot[positions] = (
            blocks.hashes[positions] >> np.uint64(1),
            hot_flags,
        )
        minimizers = window_starts + np.argmin(
            [priority[window_starts + shift] for shift in range(self.flank + 1)], axis=0
        )
        # To avoid skew, hits on a hot block are emitted as individual windows and bucketed by window hash.
        is_context_start = run_start_mask(minimizers) | is_hot[minimizers]
        starts = window_starts[is_context_start]
        block_starts = minimizers[is_context_start]
        lengths = window_starts[np.roll(is_context_start, -1)] + self.window - starts
        lead = block_starts - starts
        window_hashes = (
            blocks.hashes[starts] * _HASH_MULTIPLIER
            ^ blocks.hashes[starts + self.flank]
        )
        bucket_hashes = np.where(
            is_hot[block_starts], window_hashes, blocks.hashes[block_starts]
        )
        context_ids = reduce(
            _refine_groups,
            self._aligned(words, starts, lengths, lead),
            factorize(bucket_hashes),
        )
        return _HitContexts(
            starts,
            lengths,
            lead,
            bucket_hashes,
            blocks.doc_ids[words.owners[starts]],
            context_ids,
        )

    def _aligned(
        self, words: Words, starts: np.ndarray, lengths: np.ndarray, lead: np.ndarray
    ) -> list[np.ndarray]:
        """Align contexts on their blocks and return columns of positive word ids, left to right, padded with 0."""
        columns = []
        for shift in range(-self.flank, self.window):
            in_bounds = (lead + shift >= 0) & (lead + shift < lengths)
            columns.append(
                np.where(
                    in_bounds, words.ids.take(starts + lead + shift, mode="clip") + 1, 0
                )
            )
        return columns


def _sort_deterministically(docs: Rows) -> Rows:
    """Sort a chunk's rows so that every pass assigns the same context ids, regardless of shuffle order."""
    order = pa.table({name: docs[name] for name in ("doc_id", "text")})
    order = pc.sort_indices(order, [("doc_id", "ascending"), ("text", "ascending")])
    return {name: values.take(order) for name, values in docs.items()}


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[Iterable[np.ndarray]]:
    """Concatenate batches of equal-length columns until they are large enough to partition efficiently."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        n_buffered = n_buffered + len(batch[0])
        if n_buffered >= _ENTRIES_PER_BATCH:
            yield map(np.concatenate, zip(*buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield map(np.concatenate, zip(*buffer))


def _sort_into_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``values`` and the offsets of the resulting runs of equal values."""
    order = np.argsort(values, kind="stable")
    return order, np.append(np.flatnonzero(run_start_mask(values[order])), len(values))


def _lookup_indices(keys: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(keys, value_set=value_set).fill_null(-1).to_numpy()


def _refine_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return factorize(groups << 32 | values)


def _min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums
