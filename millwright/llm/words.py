"""Vectorized word splitting for batches of texts, and table-wide word counts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    numpy_to_list,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from millwright.llm.batches import Columns, map_partitions, split_text_batches

SPANS_TYPE = "array<struct<start: long, end: long>>"


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.tobytes().translate(table), bool)


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Words:
    """The words (maximal runs of ``word_bytes``) of each text, indexed across the batch. Null texts have no words.

    Attributes:
        data: The UTF-8 bytes of the texts, each newline-terminated, and ASCII-lowercased if ``lower`` is set.
        text_offsets: The start offset of each text in ``data``.
        starts, ends: The byte range of each word in ``data``.
        offsets: The index of each text's first word.
        counts: The number of words in each text.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ) -> None:
        self._is_null = texts.is_null()
        self._lines = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.text_offsets, self.data = binary_to_numpy(
            pc.ascii_lower(self._lines) if lower else self._lines
        )
        self._edges = np.flatnonzero(
            np.diff(byte_class_mask(self.data, word_bytes), prepend=False)
        )
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._edges, self.text_offsets) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_segment_ids(self.counts)

    @property
    def distinct(self) -> pa.Array:
        """The distinct words in the batch, as bytes."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in :attr:`distinct`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words_and_separators = numpy_to_binary(
            np.append(self._edges, len(self.data)), self.data
        )
        return words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()

    def cut(self, mask: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return the maximal runs of words selected by ``mask``, and the texts with those runs removed.

        Runs are half-open ranges of word indices per text. Text outside them is unchanged, and nulls stay null.
        """
        indices = np.flatnonzero(mask)
        is_run_start = run_start_mask(
            indices + self.owners[indices] - np.arange(len(indices))
        )
        first = indices[is_run_start]
        last = indices[np.roll(is_run_start, -1)]
        span_offsets = np.searchsorted(first, self.offsets)
        base = self.offsets[self.owners[first]]
        spans = pa.StructArray.from_arrays(
            [first - base, last + 1 - base], ["start", "end"]
        )

        bounds = np.column_stack([self.starts[first], self.ends[last]]).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(self.data)),
        )
        keep_mask[self.text_offsets[1:] - 1] = False
        n_removed = lengths_to_offsets(self.ends[last] - self.starts[first])[
            span_offsets
        ] + np.arange(len(span_offsets))
        remaining = numpy_to_binary(
            self.text_offsets - n_removed, binary_to_numpy(self._lines)[1][keep_mask]
        ).view(pa.large_string())
        return numpy_to_list(span_offsets, spans), pc.if_else(
            self._is_null, pa.scalar(None, remaining.type), remaining
        )


def lookup_word_indices(vocabulary: pa.Array, distinct_words: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if absent. Only ``distinct_words`` goes into a hash table."""
    matches = pc.index_in(vocabulary, value_set=distinct_words).fill_null(-1).to_numpy()
    indices = np.full(len(distinct_words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


class WordCache:
    """A memory-bounded cache of per-word results that a worker reuses across batches."""

    def __init__(self, most_bytes: int = 40 * 2**20) -> None:
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.large_binary())
        self._results: list[pa.Array] = []

    def results(
        self, distinct_words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the result for each of ``distinct_words``, passing only cache misses to ``compute``."""
        indices = lookup_word_indices(self._words, distinct_words)
        misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        words = pa.concat_arrays([self._words, misses])
        results = pa.concat_arrays([*self._results, compute(misses)])
        # Frequent words tend to appear early, so evict the newest entries first.
        n_retained = (
            len(words)
            if words.nbytes + results.nbytes <= self._most_bytes
            else len(self._words) * 3 // 4
        )
        self._words, self._results = words[:n_retained], [results[:n_retained]]
        return results.take(indices)


def count_words(
    docs: DataFrame,
    split_words: Callable[[pa.Array], Words],
    group_col: str | None = None,
) -> DataFrame:
    """Return the ``count`` of each binary ``word``, optionally grouped by the non-null string column ``group_col``."""
    group_cols = [group_col] if group_col else []

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            if not group_col:
                yield {"word": words.distinct, "count": np.bincount(words.ids)}
                continue
            labels = batch[group_col].dictionary_encode()
            keys = words.ids * np.int64(len(labels.dictionary)) + np.repeat(
                labels.indices.to_numpy(), words.counts
            )
            keys, counts = np.unique(keys, return_counts=True)
            word_ids, label_ids = np.divmod(keys, len(labels.dictionary))
            yield {
                "word": words.distinct.take(word_ids),
                group_col: labels.dictionary.take(label_ids),
                "count": counts,
            }

    schema = ", ".join(
        ["word binary", "count long", *[f"{name} string" for name in group_cols]]
    )
    partial_counts = map_partitions(
        docs.select(F.col("text").cast("string"), *group_cols), count_per_batch, schema
    )
    return partial_counts.groupBy("word", *group_cols).agg(
        F.sum("count").alias("count")
    )
