"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed once per bit mask. Any set of ``radius`` bits is excluded by at least one mask, so two
fingerprints within that Hamming distance always share a bucket (Pagh, "Locality-sensitive hashing without
false negatives", 2016).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millwright.llm.arrays import (
    list_to_numpy,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
)
from millwright.llm.batches import (
    Columns,
    column_named,
    map_partitions,
    temp_column_name,
    with_text_batch_columns,
)
from millwright.llm.words import NOT_SPACE, Words, byte_class_mask
from millwright.operators.components import connected_components
from millwright.operators.grouping import first_per_group, top_per_group
from millwright.operators.lookup import skew_join
from millwright.operators.skew import repartition_evenly
from millwright.workspace import stage

HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` (signed long). A bit is set if over half the shingles' XXH64 hashes set it.

    Shingles are n-grams of ``shingle`` words, ASCII-lowercased and joined by a single space. A shorter text forms
    one shingle, and a text that is null or has no words gets fingerprint 0.
    """
    return with_text_batch_columns(
        docs,
        partial(_compute_fingerprints, shingle=shingle),
        "fingerprint long",
        batch_bytes=2**20,
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among transitive near-duplicates.

    Emits one row per input row and ignores other columns. Texts with no words are grouped like any others. Rows are
    linked by fingerprint only, never by id, and ``component_id`` is null only if every id in the group is null.
    """
    labelled = _with_components(docs, shingle, radius)
    component_ids = stage(
        labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return skew_join(labelled, component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per group in :func:`near_duplicate_groups`, choosing the smallest ``doc_id``.

    A row with a null id is kept only if every id in its group is null. Ties on id are broken by a hash of the text.
    """
    order = [F.col("doc_id").isNull(), "doc_id", "text_hash"]
    representatives = first_per_group(
        _with_components(docs, shingle, radius).drop("fingerprint"),
        ["component"],
        order,
    )
    key_col = temp_column_name()
    rank_col = temp_column_name()
    retained_keys = representatives.select(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    # The ranking reuses the join's shuffle of the text, as long as the join neither casts its key nor broadcasts.
    keyed = docs.withColumn(
        key_col,
        F.struct("doc_id", F.xxhash64("text")).cast(
            retained_keys.schema[key_col].dataType
        ),
    )
    matched = keyed.join(retained_keys.hint("shuffle_hash"), key_col, "left_semi")
    tiebreaker = F.struct(*map(column_named, docs.drop("text").columns)).cast("string")
    return top_per_group(matched, [key_col], [tiebreaker], 1, rank_col).select(
        *map(column_named, docs.columns)
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks that extend ``base_mask`` such that any ``radius`` other bits are all unset in at least one mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``. A vector's mask contains the bits
    not orthogonal to it, and any ``radius`` vectors have a common orthogonal vector. Masks are signed longs.
    """
    # Unit vectors come first, so that every mask gains a bit as long as more than `radius` bits are free.
    vectors = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count()),
    )
    free_bits = [
        bit
        for bit in (*(2**position for position in range(63)), -(2**63))
        if not base_mask & bit
    ]
    assignments = list(zip(free_bits, cycle(vectors)))
    return sorted(
        {
            base_mask
            + sum(
                bit
                for bit, bit_vector in assignments
                if (bit_vector & vector).bit_count() % 2
            )
            for vector in vectors
        }
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 4096
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all distinct pairs within ``radius`` bits.

    Each bucket emits a spanning forest instead of all pairs. Buckets with more than ``bucket_limit`` members are
    not collected, but re-bucketed with covering masks over the bits in which their members may still differ.
    """
    is_oversized = F.col("count") > max(bucket_limit, 2**radius)
    members, base_masks, edge_dfs = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("fixed")),
        [0],
        [],
    )
    while base_masks:
        # One mask family per mask from the previous round. The bound on their number depends only on the radius.
        families_json = json.dumps(
            {base_mask: covering_masks(radius, base_mask) for base_mask in base_masks}
        )
        masks = F.from_json(F.lit(families_json), "map<string, array<long>>")[
            F.col("fixed").cast("string")
        ]
        entries = repartition_evenly(members, "fingerprint").select(
            "fingerprint", F.explode(masks).alias("mask")
        )
        entries = entries.withColumn(
            "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        candidate_buckets = stage(
            entries.groupBy("mask", "bucket").count().filter("count > 1")
        )
        entries = skew_join(
            entries, candidate_buckets, ["mask", "bucket"], "inner", exploded=True
        )
        buckets = (
            entries.filter(~is_oversized)
            .groupBy("mask", "bucket")
            .agg(F.collect_list("fingerprint").alias("all"))
        )
        edge_dfs.append(
            map_partitions(
                buckets.select("all"),
                partial(_build_spanning_forests, radius=radius),
                "one long, other long",
            )
        )

        base_masks = [
            row.mask
            for row in candidate_buckets.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if base_masks:
            members = stage(
                entries.filter(is_oversized).select(
                    "fingerprint", F.col("mask").alias("fixed")
                )
            )
    return reduce(lambda acc, df: acc.union(df), edge_dfs)


def _with_components(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fingerprinted = stage(with_fingerprints(texts, shingle).drop("text"))
    components = connected_components(
        find_near_duplicate_edges(
            stage(fingerprinted.select("fingerprint").distinct()), radius
        )
    )
    labelled = skew_join(
        fingerprinted,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    return stage(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> Columns:
    words = Words(texts, lower=True)
    text_bytes = words.data.copy()
    keep_mask = byte_class_mask(words.data, NOT_SPACE).copy()
    text_bytes[words.ends], keep_mask[words.ends] = ord(" "), True
    normalized = text_bytes[keep_mask].tobytes()
    word_offsets = lengths_to_offsets(words.ends - words.starts + 1)

    lengths = np.minimum(words.counts, shingle)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    shingle_starts = ragged_range(words.offsets[:-1], n_shingles)
    doc_indices = lengths_to_segment_ids(n_shingles)
    byte_ranges = zip(
        word_offsets[shingle_starts].tolist(),
        (word_offsets[shingle_starts + lengths[doc_indices]] - 1).tolist(),
    )
    hashes = np.array(
        [
            xxh64_intdigest(normalized[start:end], HASH_SEED)
            for start, end in byte_ranges
        ],
        "<u8",
    )

    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(doc_indices << 8 | byte, minlength=256 * len(texts))
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > n_shingles[:, None], bitorder="little"
        ).view("<i8")
    }


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[Columns]:
    """Run union-find on each batch of buckets and yield an edge from every non-root fingerprint to its root."""
    for batch in batches:
        offsets, members = list_to_numpy(batch["all"])
        fingerprints, nodes = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        roots = np.arange(len(fingerprints))
        positions = np.arange(len(members))
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        for gap in count(1):
            positions = positions[positions + gap < bucket_ends[positions]]
            if not len(positions):
                break
            matched = positions[
                np.bitwise_count(bits[positions] ^ bits[positions + gap]) <= radius
            ]
            roots = _union_roots(roots, nodes[matched], nodes[matched + gap])
        is_non_root = roots != np.arange(len(roots))
        yield {
            "one": fingerprints[is_non_root],
            "other": fingerprints[roots[is_non_root]],
        }


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each pair of ``src`` and ``dst`` nodes and return the root of every node."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
