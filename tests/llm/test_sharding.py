"""Shards are balanced and contiguous, follow Hilbert curve order, and support file skipping on read."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millwright.llm.queries import document_shards
from millwright.llm.sharding import hilbert_index, read_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, make_df


def assert_even_and_in_curve_order(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) <= set(range(n_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in rows] == [
        slot for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert [row.hilbert_index for row in rows] == sorted(
        row.hilbert_index for row in rows
    )


@pytest.mark.parametrize("n_dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def reference_hilbert_curve(side):
    """Return the cells of a square grid in Hilbert order, built recursively from its four quadrants."""
    if side == 1:
        return [(0, 0)]
    half = side // 2
    subcurve = reference_hilbert_curve(side // 2)
    upper = [(x + offset, y + half) for offset in (0, half) for x, y in subcurve]
    return (
        [(y, x) for x, y in subcurve]
        + upper
        + [(side - 1 - y, half - 1 - x) for x, y in subcurve]
    )


def test_shard_assignment_matches_python_reference(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (key, rng.choice([None, 5, 5, *range(12)]), f"s{rng.randrange(30)}")
        for key in range(500)
    ]
    df = make_df(spark, "id long, size long, source string", rows)
    write_shards(df, str(tmp_path), ["size", "source"], ["id"], n_shards=7, bits=3)

    def sort_key(row):
        ranks = [
            sum(
                row[i] is not None and (other[i] is None or other[i] < row[i])
                for other in rows
            )
            for i in (1, 2)
        ]
        cell = tuple(rank * 8 // len(rows) for rank in ranks)
        return reference_hilbert_curve(8).index(cell), xxh64_intdigest(
            row[0].to_bytes(8, "little"), 42
        )

    shard_groups = groupby(
        enumerate(sorted(rows, key=sort_key)), lambda ranked: ranked[0] * 7 // len(rows)
    )
    expected = [
        (row[0], shard, slot)
        for shard, group in shard_groups
        for slot, (_, row) in enumerate(group)
    ]
    assert_same_rows(
        read_shards(spark, str(tmp_path)).select("id", "shard", "slot").collect(),
        expected,
    )


def test_hot_cell_is_split_evenly_and_range_filters_skip_files(spark, tmp_path):
    grid = [
        (i, x**3, f"s{y:02}", "junk")
        for i, (x, y) in enumerate(product(range(40), repeat=2))
    ]
    rows = [
        *grid,
        *[(-i, 8000, "s20", "junk") for i in range(800)],
        *[(None, None, None, "junk")] * 200,
    ]
    df = make_df(spark, "id long, count long, value string, shard string", rows)
    write_shards(df, str(tmp_path), ["count", "value"], ["id"], n_shards=16)

    full_df = read_shards(spark, str(tmp_path))
    stored = full_df.collect()
    assert_same_rows([row[:3] for row in stored], [row[:3] for row in rows])
    assert_even_and_in_curve_order(stored, 16)

    filtered_df = read_shards(
        spark, str(tmp_path), {"count": (0, 125), "value": ("s33", "s39")}
    )
    assert_same_rows(
        filtered_df.select("id").collect(),
        [row[:1] for row in grid if row[1] <= 125 and row[2] >= "s33"],
    )
    assert len(filtered_df.inputFiles()) <= len(full_df.inputFiles()) / 4
    assert read_shards(spark, str(tmp_path), {"value": ("t", "u")}).collect() == []


def test_row_bytes_balances_sort_tasks_without_changing_assignment(spark, tmp_path):
    rows = [(i, 100_000 if i % 10 == 0 else i) for i in range(800)]
    df = make_df(spark, "id long, size long", [*rows, (-1, None), (-2, -5)])
    write_shards(df, str(tmp_path / "plain"), ["size"], ["id"], n_shards=3)
    write_shards(
        df,
        str(tmp_path / "weighed"),
        ["size"],
        ["id"],
        n_shards=3,
        row_bytes=F.col("size"),
    )
    unweighted_df, weighted_df = (
        read_shards(spark, str(tmp_path / name)) for name in ("plain", "weighed")
    )
    assert_same_rows(weighted_df.collect(), unweighted_df.collect())

    task_id = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")
    bytes_per_task = [
        n_bytes
        for _, n_bytes in weighted_df.select(task_id, "size")
        .groupBy("task")
        .sum("size")
        .collect()
    ]
    assert max(bytes_per_task) < 1.2 * sum(bytes_per_task) / 8


def test_heavily_duplicated_row_is_distributed_across_sort_tasks(
    splitting_spark, tmp_path
):
    rows = [(1, 5), *[(None, 7)] * 400, (3, 9)]
    write_shards(
        make_df(splitting_spark, "id long, size long", rows),
        str(tmp_path),
        ["size"],
        ["id"],
        n_shards=2,
    )
    stored = (
        read_shards(splitting_spark, str(tmp_path))
        .withColumn("file", F.input_file_name())
        .collect()
    )
    assert_same_rows([row[:2] for row in stored], rows)
    assert_even_and_in_curve_order(stored, 2)
    assert max(Counter(row.file for row in stored).values()) < len(rows) / 4


def test_assigns_all_edge_case_documents_with_more_shards_than_rows(spark, odd_corpus):
    rows = document_shards(spark, odd_corpus, n_shards=20).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded],
    )
    assert_even_and_in_curve_order(rows, 20)


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    assert document_shards(spark, empty_corpus).collect() == []
