"""Byte-level BPE encoding and decoding of documents using a tokenization automaton.

The automaton is compiled once and broadcast. Its size depends only on the tokenizer, and no shuffle is required.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from millwright.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    list_to_numpy,
    numpy_to_list,
    lengths_to_offsets,
)
from millwright.llm.automaton import TokenAutomaton
from millwright.llm.batches import (
    Columns,
    slice_by_size,
    with_batch_columns,
    with_text_batch_columns,
)
from millwright.llm.words import (
    WordCache,
    byte_class,
    byte_class_mask,
    lookup_word_indices,
)

# Bytes that map to themselves in a tokenizer file. All other bytes map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Bytes that never start a whitespace character in UTF-8.
_NON_SPACE_LEAD_BYTES = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")
_IDS_PER_BATCH = 2**20


def encode_texts(
    docs: DataFrame, tokenizer_path: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add the token ``ids``, the count ``n_tokens`` and the checksum ``ids_sha256``.

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or padding. A special
    token that appears literally in a text is encoded as that token. Null and empty texts produce no ids.
    The checksum is computed over little-endian 32-bit integers. If ``round_trip`` is set, ``decoded`` is also added,
    as in :func:`decode_ids`. Returns one row per input row, replacing existing columns with the same names.
    """
    codec = docs.sparkSession.sparkContext.broadcast(ByteCodec(tokenizer_path))

    def encode_batch(texts: pa.Array) -> Columns:
        offsets, ids = codec.value.encode(texts)
        ids_le = ids.astype("<i4", copy=False)
        return {
            "ids": numpy_to_list(offsets, ids),
            "n_tokens": np.diff(offsets),
            "ids_sha256": [
                hashlib.sha256(ids_le[start:end]).hexdigest()
                for start, end in pairwise(offsets.tolist())
            ],
            **({"decoded": codec.value.decode(offsets, ids)} if round_trip else {}),
        }

    schema = "ids array<int>, n_tokens long, ids_sha256 string" + (
        ", decoded string" if round_trip else ""
    )
    return with_text_batch_columns(docs, encode_batch, schema)


def decode_ids(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` to text, including special tokens, and add the result as ``decoded``.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = tokens.sparkSession.sparkContext.broadcast(ByteCodec(tokenizer_path))

    def decode_batch(id_lists: pa.Array) -> Iterator[Columns]:
        for chunk in slice_by_size(id_lists.value_lengths(), _IDS_PER_BATCH):
            yield {"decoded": codec.value.decode(*list_to_numpy(id_lists[chunk]))}

    return with_batch_columns(
        tokens,
        F.array_compact(F.coalesce("ids", F.array())),
        decode_batch,
        "decoded string",
    )


class ByteCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file and compiled to an automaton."""

    def __init__(self, tokenizer_path: str) -> None:
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._automaton = TokenAutomaton(
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges]
        )
        vocab = {
            _token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
        }
        self._ids = np.array(
            [vocab[label] for label in self._automaton.labels], np.int32
        )

        self._specials = pa.array(list(special_tokens), pa.large_binary())
        self._special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )
        special_regex = "|".join(
            map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_pattern = regex.compile(f"({special_regex or '(?!)'})")
        self._word_pattern = _word_pattern()

        id_to_token = {
            token_id: token
            for token, token_id in [*vocab.items(), *special_tokens.items()]
        }
        self._labels = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, returning per-text offsets and a flat array of token ids."""
        # A space followed by a non-whitespace character always starts a word, so the segments between such spaces
        # can be deduplicated and encoded independently.
        text_offsets, data = binary_to_numpy(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & byte_class_mask(
            data[1:], _NON_SPACE_LEAD_BYTES
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = numpy_to_binary(boundaries, data).dictionary_encode()
        offsets, ids = list_to_numpy(
            self._memo.results(pieces.dictionary, self._encode_pieces).take(
                pieces.indices
            )
        )
        return offsets[np.searchsorted(boundaries, text_offsets)], ids

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[str]:
        """Decode each sequence of token ids to a string."""
        unk_id = len(self._labels) - 1
        byte_offsets, data = binary_to_numpy(
            self._labels.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(byte_offsets[offsets].tolist())
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        word_lists = [
            self._split(piece.decode(errors="replace"))
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        words = pa.array(
            list(chain.from_iterable(word_lists)), pa.large_binary()
        ).dictionary_encode()
        offsets, tokens = self._automaton.encode(words.dictionary)
        encodings = pa.concat_arrays(
            [self._special_ids, numpy_to_list(offsets, self._ids[tokens])]
        )
        special_idx = lookup_word_indices(self._specials, words.dictionary)
        encoding_idx = np.where(
            special_idx >= 0,
            special_idx,
            len(self._specials) + np.arange(len(special_idx)),
        )
        offsets, ids = list_to_numpy(
            encodings.take(encoding_idx[words.indices.to_numpy()])
        )
        return numpy_to_list(
            offsets[lengths_to_offsets(np.fromiter(map(len, word_lists), np.int64))],
            ids,
        )

    def _split(self, piece: str) -> list[str]:
        if not self._special_pattern.search(piece):
            return self._word_pattern.findall(piece)
        parts = enumerate(self._special_pattern.split(piece))
        return [
            word
            for i, part in parts
            for word in ([part] if i % 2 else self._word_pattern.findall(part))
        ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tok = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        model.get("type") != "BPE",
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        pre_tok.get("type") != "ByteLevel"
        or pre_tok.get("add_prefix_space")
        or not pre_tok.get("use_regex", True),
        *[
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ],
        *[" " in token["content"] for token in config["added_tokens"]],
    ]
    if any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_unicode_to_byte_table()).encode("latin-1")


@cache
def _unicode_to_byte_table() -> dict[int, int]:
    return dict(
        enumerate(
            (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
        )
    )


@cache
def _word_pattern() -> regex.Pattern:
    """Build the pre-tokenization regex, which matches contractions, letters, numbers, symbols and whitespace."""
    letter = _tokenizer_compatible_category(r"\p{L}")
    number = _tokenizer_compatible_category(r"\p{N}")
    return regex.compile(
        rf"(?V1)'(?:s|t|re|ve|m|ll|d)| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"
    )


def _tokenizer_compatible_category(category: str) -> str:
    """Return a regex for a Unicode category, excluding characters newer than the Unicode version of ``tokenizers``."""
    chars = "".join(
        regex.findall(f"{category}+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    runs = ByteLevel(add_prefix_space=False).pre_tokenize_str(chars)
    excluded_ranges = "".join(
        f"{chars[start]}-{chars[end - 1]}" for _, (start, end) in runs[1::2]
    )
    return f"[{category}--[{excluded_ranges}]]" if excluded_ranges else category
