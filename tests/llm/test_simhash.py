"""Covering masks find every near-duplicate edge, so SimHash clusters match an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from millwright.llm.queries import near_duplicates
from millwright.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.conftest import write_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    ascii_lower,
    prose,
    split_words,
)
from tests.support import assert_same_rows, make_df, reference_connected_components


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]


def test_any_four_bits_are_excluded_by_some_mask():
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    masks = np.array(covering_masks(4)).view(np.uint64)
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32
    assert ((bits.sum(axis=1)[:, None] & masks) == 0).any(axis=1).all()


def test_clusters_match_all_pairs_comparison(spark, tmp_path):
    edited_rows = [
        (100 + 20 * seed + i, prose(seed, 900)[7 * i**2 :])
        for seed in (7, 8)
        for i in range(20)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *edited_rows,
        (7, prose(3, 60).upper().replace(" ", "\t ")),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    cluster_by_fingerprint = {
        value: cluster
        for cluster in reference_connected_components(
            find_near_duplicate_pairs(set(fingerprints))
        )
        for value in cluster
    }

    def get_min_doc_id(value):
        cluster = cluster_by_fingerprint.get(value, {value})
        return min(
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in cluster and doc_id is not None
        )

    assert max(map(len, cluster_by_fingerprint.values())) > 3
    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert_same_rows(
        near_duplicates(spark, write_corpus(tmp_path, rows)).collect(), expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    bit_flips = [rng.sample(range(0, 64, 2), rng.randint(2, 7)) for _ in range(400)]
    fingerprints = {
        (0x5DEECE66D1234567 ^ sum(1 << bit for bit in bits)) - 2**63
        for bits in bit_flips
    }
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint long", [(value,) for value in fingerprints]),
        4,
        bucket_limit=16,
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        find_near_duplicate_pairs(fingerprints)
    )


def test_keeps_exactly_one_unmodified_row_per_cluster(spark):
    text_a, text_b = prose(1, 80), prose(2, 80)
    rows = [
        (None, text_a),
        (2, text_a),
        (2, text_a),
        (3, text_a.upper()),
        (None, text_b),
        (None, text_b),
        (5, None),
        (4, ""),
    ]
    docs_df = make_documents_df(
        spark, rows, clashing=["fingerprint", "component", "text_hash"]
    )
    expected = [
        (*row, "junk", "junk", "junk") for row in [(2, text_a), (None, text_b), (4, "")]
    ]
    assert_same_rows(drop_near_duplicates(docs_df).collect(), expected)


def test_empty_corpus_produces_no_clusters(spark, empty_corpus):
    assert near_duplicates(spark, empty_corpus).collect() == []
