"""ORC storage for token ids, supporting parallel stripe reads and lookups by document.

A token store is a directory with two tables. ``tokens`` has one row per document, sorted by ``doc_id`` across
files. ORC stores the ids with integer run-length encoding and indexes each row group with min/max statistics
and a Bloom filter on ``doc_id``. ``parts`` records the global token offset of each file.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millwright.llm.arrays import list_to_numpy, numpy_to_list
from millwright.llm.batches import (
    Columns,
    map_partitions,
    split_text_batches,
    slice_texts,
    with_batch_columns,
)
from millwright.llm.words import WordCache, Words
from millwright.operators.lookup import skew_join
from millwright.operators.skew import find_hot_groups
from millwright.workspace import stage_with_ids

_TOKENS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start long"

# Limit the input per call, since the tokenizer's encodings use about 100 bytes per token.
_BYTES_PER_CALL = 2**17

# Most words consist of Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&)*,-.:;?'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]+)?")


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    word_level: bool = False,
    stripe_bytes: int = 16 * 2**20,
    index_rows: int = 1000,
) -> None:
    """Encode each text without special tokens, append ``eos_id``, and write the ids to a new token store.

    A null or empty text is stored as just the EOS id. No rows are dropped: duplicate ``doc_id`` values are
    ordered by text hash, and null ones sort last. Other columns are ignored.
    ``parts`` is written last, so a partially written store cannot be read.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        store_dir: Output directory. Must not already contain a store.
        tokenizer_path: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
        eos_id: The token id appended to each document.
        word_level: Set this if the tokenizer drops whitespace and encodes words independently. Workers then
            cache the ids per word, which is several times faster.
        stripe_bytes: ORC stripe size. Stripes are the unit of read parallelism.
        index_rows: ORC row index stride (minimum 1,000), the granularity of Bloom filters and data skipping.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(_Encoder(tokenizer_path, word_level))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in split_text_batches(batches):
            offsets, ids = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "start_in_part": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": numpy_to_list(offsets, ids),
            }
            tokens_written += len(ids)

    # Sort before encoding: range partitioning samples its input, which would otherwise encode every text twice.
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.xxhash64("text").alias("tie"),
    )
    if find_hot_groups(docs, ["doc_id"]):
        # Add a tiebreaker so duplicate rows don't all land in one partition. Their order doesn't affect the output.
        texts = stage_with_ids(texts)
        sort_keys = [*sort_keys, "id"]
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_rows,
        "orc.row.index.stride": index_rows,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_partitions(sorted_df, encode, _TOKENS_SCHEMA).write.options(**orc_options).orc(
        f"{store_dir}/tokens"
    )

    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{store_dir}/tokens")
    sizes = dict(sorted(tokens.groupBy("part").agg(F.sum("n_tokens")).collect()))
    starts = list(accumulate(sizes.values(), initial=0))[:-1]
    parts = pa.table(
        {
            "part": pa.array(sizes.keys(), pa.int32()),
            "part_start": pa.array(starts, pa.int64()),
        }
    )
    spark.createDataFrame(parts).coalesce(1).write.orc(f"{store_dir}/parts")


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` from a token store.

    Spark distributes a file's stripes across tasks. ``doc_ids``, like any later filter on ``doc_id``, is pushed down
    to the ORC reader, which skips files, stripes and row groups using min/max statistics and Bloom filters.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{store_dir}/tokens")
    if doc_ids is not None:
        tokens = tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    joined = skew_join(
        tokens, spark.read.schema(_PARTS_SCHEMA).orc(f"{store_dir}/parts"), "part"
    )
    return joined.select(
        "doc_id",
        (F.col("part_start") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        "ids",
    )


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the unsigned CRC-32 of ``ids`` serialized as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> Iterator[Columns]:
        offsets, ids = list_to_numpy(id_lists)
        ids = ids.astype("<i4", copy=False)
        yield {
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
            ]
        }

    return with_batch_columns(tokens, F.col("ids"), compute_checksums, "ids_crc32 long")


class _Encoder:
    def __init__(self, tokenizer_path: str, word_level: bool) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(64 * 2**20) if word_level else None
        self._spellings = _build_plain_char_map(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo is None:
            return list_to_numpy(
                _encode_in_batches(
                    self._encode_texts, texts.fill_null("").cast(pa.large_binary())
                )
            )
        words = Words(texts)
        ids_per_word = self._memo.results(
            words.distinct, partial(_encode_in_batches, self._encode_words)
        )
        offsets, ids = list_to_numpy(ids_per_word.take(words.ids))
        return offsets[words.offsets], ids

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode like :meth:`_encode_texts`, but pass plain words directly to the model, which is twice as fast."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        matches = [char_map and _PLAIN_WORD.fullmatch(word) for word in words]
        fallback_ids = iter(
            self._encode_texts(
                [word for word, match in zip(words, matches) if not match]
            )
        )
        return [
            (
                [
                    token.id
                    for part in match.groups()
                    if part
                    for token in tokenize(part.translate(char_map))
                ]
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]


def _build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain-word character to its normalized, pre-tokenized form.

    The map is empty unless plain words reach the model as just their letters and, separately, their punctuation.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(
        set(token) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
    ):
        return {}
    char_map = {
        ord(character): "".join(pre_tokenize(character))
        for character in _LETTERS + _PUNCTUATION
    }
    return (
        char_map
        if pre_tokenize(_LETTERS + _PUNCTUATION)
        == [part.translate(char_map) for part in (_LETTERS, _PUNCTUATION)]
        else {}
    )


def _encode_in_batches(
    encode: Callable[[list[str]], list[list[int]]], values: pa.Array
) -> pa.Array:
    chunks = []
    for row_slice in slice_texts(values, _BYTES_PER_CALL):
        texts = [
            value.decode(errors="replace")
            for value in values[row_slice].to_numpy(zero_copy_only=False)
        ]
        chunks.append(pa.array(encode(texts), pa.list_(pa.int32())))
    return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
