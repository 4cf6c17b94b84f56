"""Tests that the token automaton matches sequential BPE merges and the codec matches the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millwright.llm.automaton import TokenAutomaton
from millwright.llm.bpe import ByteCodec, decode_ids, encode_texts
from millwright.llm.queries import byte_pair_round_trip
from millwright.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


def apply_merges(word, merges):
    tokens = [bytes([value]) for value in word]
    for pair in merges:
        pos = 0
        while pos < len(tokens):
            if tuple(tokens[pos : pos + 2]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
            pos += 1
    return tokens


def test_automaton_matches_sequential_merges_on_random_merge_lists():
    for seed in range(60):
        rng, tokens, merges = random.Random(seed), [b"a", b"b", b"c"], []
        while len(merges) < 30:
            pair = rng.choice(tokens[: rng.randint(2, 33)]), rng.choice(
                tokens[: rng.randint(2, 33)]
            )
            if b"".join(pair) not in tokens:
                merges.append(pair)
                tokens.append(b"".join(pair))
        automaton = TokenAutomaton(merges)
        words = [b"".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(40)]
        offsets, path = automaton.encode(pa.array(words))
        encoded = [
            [automaton.labels[token] for token in path[start:end]]
            for start, end in pairwise(offsets)
        ]
        assert encoded == [apply_merges(word, merges) for word in words]


def test_codec_matches_library_and_round_trips_random_strings(library):
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r\x1c\x85   　'sStre1²!.é漢🙂\x00«",
        "'ll",
        "aaaa",
        "===",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    texts += [
        f"a{chr(code_point)}1"
        for code_point in range(0, 0x34000, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [library.decode(rng.choices(range(50_256), k=8)) for _ in range(4000)]
    codec = ByteCodec(resolve_tokenizer_path(BYTE_TOKENIZER))
    for batch in (texts, texts[:100], [""]):
        offsets, ids = codec.encode(pa.array(batch))
        expected = [
            encoding.ids
            for encoding in library.encode_batch(batch, add_special_tokens=False)
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
        assert codec.decode(offsets, ids) == batch


def test_round_trip_query_hashes_ids_and_decoded_text(spark, odd_corpus, library):
    def count_and_hash_tokens(text):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *[hashlib.sha256(payload).hexdigest() for payload in payloads]

    expected = [
        (doc_id, *count_and_hash_tokens(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(byte_pair_round_trip(spark, odd_corpus).collect(), expected)


def test_decode_handles_nulls_invalid_ids_and_partial_characters(spark, library):
    partial_char_ids = library.encode("🙂").ids[:1]
    rows = [(None,), ([],), ([15496, None, -1, 99_999, 50256],), (partial_char_ids,)]
    tokens_df = make_df(spark, "ids array<int>, decoded int", rows).coalesce(1)
    decoded = [
        row.decoded
        for row in decode_ids(
            tokens_df, resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
    ]
    assert decoded == ["", "", "Hello<|endoftext|>", library.decode(partial_char_ids)]


def test_encode_handles_empty_input_with_conflicting_columns(spark):
    encoded_df = encode_texts(
        make_documents_df(spark, [], clashing=["ids"]),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    assert encoded_df.collect() == [] and encoded_df.columns == [
        "doc_id",
        "text",
        "ids",
        "n_tokens",
        "ids_sha256",
    ]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteCodec(resolve_tokenizer_path(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="before one of its parts"):
        TokenAutomaton([(b"ab", b"c"), (b"a", b"b")])
