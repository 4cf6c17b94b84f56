"""Tests that the manifest matches pure-Python Merkle trees and verification detects modified, missing and added rows."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millwright.llm.merkle import Manifest
from millwright.llm.queries import verified_documents
from millwright.llm.tables import FULL_DOCUMENTS
from millwright.session import with_settings
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS
from tests.support import assert_same_rows, make_df


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def build_merkle_tree(level, arity):
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    proofs, indices = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        groups = [level[start : start + arity] for start in range(0, len(level), arity)]
        for proof, index in zip(proofs, indices):
            group, pos = groups[index // arity], index % arity
            proof.append((pos, "".join(group[:pos] + group[pos + 1 :])))
        level, indices = [digest(*group) for group in groups], [
            index // arity for index in indices
        ]
    return level[0], proofs


def compute_root_from_proof(node, proof):
    for pos, siblings in proof:
        node = digest(siblings[: 64 * pos], node, siblings[64 * pos :])
    return node


def reference_manifest(rows, arity):
    """Return the expected (id, leaf, subroot, root, proof) for each row."""
    sorted_rows = sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in (row[2], row[0], leaf_of(row))
        ],
    )
    partitions = [
        list(partition) for _, partition in groupby(sorted_rows, lambda row: row[2])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, partition)), arity)
        for partition in partitions
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], leaf_of(row), subroot, root, (*proof, *subroot_proof))
        for partition, (subroot, proofs), subroot_proof in zip(
            partitions, subtrees, subroot_proofs
        )
        for row, proof in zip(partition, proofs)
    ]


def table(spark, rows):
    conflicting_columns = {
        name: F.lit("junk") for name in ("id", "digest", "part", "leaf", "node", "twin")
    }
    return (
        make_df(spark, FULL_DOCUMENTS.schema.toDDL(), rows)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def collect_verification_results(manifest, rows):
    results = manifest.verify(table(manifest.spark, rows)).collect()
    return [
        (
            *row[:4],
            None if row.proof is None else tuple(map(tuple, row.proof)),
            *row[5:],
        )
        for row in results
    ]


def test_verification_fails_only_for_modified_missing_and_added_rows(
    splitting_spark, tmp_path
):
    rows = [
        (doc_id, None, "en", None if text is None else len(text), text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    # The last partition key sorts after the previous one in UTF-8, but before it in UTF-16.
    for lang, size in {
        None: 1,
        "": 3,
        "-": 4,
        "de": 10,
        "￮": 2,
        "\U0001f642": 1,
    }.items():
        rows += [(1000 - len(rows) - i, "1:-", lang, -i, "Text") for i in range(size)]
    rows += [(7, "copy", "en", 0, "")] * 60 + [(9, None, "en", None, LONG_TEXT)]
    manifest = Manifest(
        splitting_spark,
        str(tmp_path / "nodes"),
        FULL_DOCUMENTS.columns,
        "lang",
        3,
        stripe_leaves=7,
    )
    manifest.write(table(splitting_spark, rows))

    by_id = {row[0]: row for row in rows}
    modified = {
        984: (*by_id[984][:4], "text"),
        970: (970, "1:-", "fr", *by_id[970][3:]),
        -3: (*by_id[-3][:4], ""),
    }
    tampered_rows = [modified.get(row[0], row) for row in rows if row[0] != 4] + [
        (8, None, "en", 3, "new")
    ]
    expected = [(8, None, None, manifest.root(), None, None, False)]
    for doc_id, leaf, subroot, root, proof in reference_manifest(rows, 3):
        computed_root = (
            None
            if doc_id == 4
            else compute_root_from_proof(
                leaf_of(modified[doc_id]) if doc_id in modified else leaf, proof
            )
        )
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                proof,
                computed_root,
                doc_id != 4 and doc_id not in modified,
            )
        )
    assert_same_rows(collect_verification_results(manifest, tampered_rows), expected)

    nodes = sorted(manifest.nodes().collect(), key=lambda node: node.first_leaf)
    assert len({node.node for node in nodes}) == len(nodes)
    for parent in (node for node in nodes if node.children):
        assert parent.digest.hex() == digest(
            *[node.digest.hex() for node in nodes if node.parent == parent.node]
        )


def test_query_matches_reference_beyond_cte_recursion_row_limit(spark, medium_source):
    arrow_table = pq.read_table(
        f"{medium_source}/documents.parquet", columns=FULL_DOCUMENTS.columns
    )
    rows = [tuple(row.values()) for row in arrow_table.to_pylist()]
    expected = [
        (
            doc_id,
            leaf,
            subroot,
            root,
            digest(*[siblings for _, siblings in proof]),
            root,
            True,
        )
        for doc_id, leaf, subroot, root, proof in reference_manifest(rows, 8)
    ]
    limited_spark = with_settings(spark, {"spark.sql.cteRecursionRowLimit": "10"})
    assert_same_rows(
        verified_documents(limited_spark, medium_source).collect(), expected
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["no row", "one row"])
def test_root_is_leaf_for_single_row_and_none_for_empty_table(spark, tmp_path, rows):
    manifest = Manifest(spark, str(tmp_path / "nodes"), FULL_DOCUMENTS.columns, "lang")
    manifest.write(table(spark, rows))
    leaf = digest("-----") if rows else None
    assert manifest.root() == leaf
    assert collect_verification_results(manifest, rows) == [
        (None, leaf, leaf, leaf, (), leaf, True)
    ] * len(rows)
