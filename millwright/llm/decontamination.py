"""Detection and removal of benchmark contamination in training text, using one FM-index per shard.

A shard is a few megabytes of consecutive documents within a task, so the corpus is never shuffled. Instead, the
benchmark is distributed to the executors' disks as size-checked files, one per block. Each index is built once and
queried block by block, so only one block is in memory at a time regardless of benchmark size.
"""

from __future__ import annotations

import pickle
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    count_per_segment,
    ranges_to_mask,
    numpy_to_list,
    lengths_to_segment_ids,
    ragged_range,
)
from millwright.llm.batches import BATCH_BYTES, Columns, with_text_batch_columns
from millwright.llm.fm_index import FMIndex
from millwright.llm.words import SPANS_TYPE, Words, byte_class, lookup_word_indices
from millwright.operators.numbering import number_rows
from millwright.workspace import distribute_file

# Digits, lowercase letters and all non-ASCII bytes.
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_RESULT_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string"
_DOCUMENT_END, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    shard_bytes: int = BATCH_BYTES,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Flag every word in ``text`` that belongs to an n-gram of ``window`` words shared with a benchmark item.

    ASCII letters are lowercased, and words are split on non-alphanumeric ASCII characters. Items shorter than
    ``window`` are matched in full, and items that are null or have no words never match. Adds:

    - ``n_words`` and ``n_hit``, the total and matched word counts, both 0 for a null text;
    - ``hit_spans``, the matches merged into half-open word ranges;
    - ``item_ids``, the sorted distinct ids of matched items, as strings. Items with a null id match but are not listed;
    - ``clean_text``, the text with the spans removed and otherwise unchanged, or null for a null text.

    Args:
        docs: Documents with a ``text`` column. Each input row produces one output row, and other columns pass
            through unless an added column has the same name.
        benchmark: Items with ``item_id`` and ``text`` columns. May be empty or contain duplicate ids or texts.
        window: The n-gram length in words.
        shard_bytes: Approximate bytes of text per index. Does not affect the result.
        block_bytes: Bytes of benchmark data held in memory at once, to within one item. Does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    payloads = (
        pickle.dumps(_BenchmarkNgrams(block.toArrow(), window))
        for block in _blocks(benchmark, block_bytes)
    )
    files = [distribute_file(docs.sparkSession, payload) for payload in payloads]
    return with_text_batch_columns(
        docs, partial(_search_shard, files), _RESULT_SCHEMA, shard_bytes
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).dropna(subset="text")
    items = items.withColumn(
        "size", F.octet_length(F.concat_ws("", "item_id", "text")) + 1
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    with_offsets = number_rows(
        items.distinct(), "number", ["item_id", "text"], end="size"
    )
    starts = range(0, total_bytes, block_bytes)
    return [
        with_offsets.filter(with_offsets["end"].between(start + 1, start + block_bytes))
        for start in starts
    ]


class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as ranges into a flat array of word ids."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words(items["text"].combine_chunks(), WORD_BYTES, lower=True)
        lengths = np.minimum(words.counts, window)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.vocabulary = words.distinct
        self.word_ids = words.ids
        self.item_ids = items["item_id"].combine_chunks()
        self.items = lengths_to_segment_ids(ngram_counts)
        self.ends, self.lengths = (
            ragged_range(words.offsets[:-1] + lengths, ngram_counts),
            lengths[self.items],
        )


def _search_shard(files: list[str], texts: pa.Array) -> Columns:
    words = Words(texts, WORD_BYTES, lower=True)
    index = FMIndex(
        np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
    )
    hit_mask = np.zeros(len(words), bool)
    match_tables = []
    for name in files:
        block_mask, block_matches = _match_ngrams(
            pickle.loads(Path(SparkFiles.get(name)).read_bytes()), words, index
        )
        hit_mask |= block_mask
        match_tables.append(block_matches)

    spans, clean_texts = words.cut(hit_mask)
    matches = _deduplicate(pa.concat_tables(match_tables)).sort_by(
        [("owner", "ascending"), ("item_id", "ascending")]
    )
    offsets = np.searchsorted(matches["owner"].to_numpy(), np.arange(len(texts) + 1))
    return {
        "n_words": words.counts,
        "n_hit": count_per_segment(hit_mask, words.offsets),
        "hit_spans": spans,
        "item_ids": numpy_to_list(offsets, matches["item_id"].combine_chunks()),
        "clean_text": clean_texts,
    }


def _match_ngrams(
    ngrams: _BenchmarkNgrams, words: Words, index: FMIndex
) -> tuple[np.ndarray, pa.Table]:
    """Return a mask of the shard's matched words and the distinct pairs of document (``owner``) and ``item_id``."""
    shard_word_ids = lookup_word_indices(words.distinct, ngrams.vocabulary)
    symbols = np.where(shard_word_ids < 0, -1, shard_word_ids + _FIRST_WORD)[
        ngrams.word_ids
    ]
    first_rows, counts = index.search(symbols, ngrams.ends, ngrams.lengths)

    # Identical n-grams share a first row and length, so deduplicate on that key to locate each only once.
    matched_idx = np.flatnonzero(counts)
    keys = first_rows[matched_idx] << 32 | ngrams.lengths[matched_idx]
    _, first_idx, ngram_ids = np.unique(keys, return_index=True, return_inverse=True)
    unique_idx = matched_idx[first_idx]
    positions = index.locate(ragged_range(first_rows[unique_idx], counts[unique_idx]))
    hit_ngram_ids = lengths_to_segment_ids(counts[unique_idx])
    doc_idx = lengths_to_segment_ids(words.counts + 1)[positions]
    starts = positions - doc_idx
    hit_mask = ranges_to_mask(
        starts, starts + ngrams.lengths[unique_idx][hit_ngram_ids], len(words)
    )

    doc_ngrams = _deduplicate(pa.table({"owner": doc_idx, "wording": hit_ngram_ids}))
    items = pa.table(
        {
            "wording": ngram_ids,
            "item_id": ngrams.item_ids.take(ngrams.items[matched_idx]),
        }
    ).drop_null()
    matches = doc_ngrams.join(
        _deduplicate(items), "wording", join_type="inner", use_threads=False
    )
    return hit_mask, _deduplicate(matches.select(["owner", "item_id"]))


def _deduplicate(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
