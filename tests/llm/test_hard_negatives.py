"""Tests that the threshold algorithm matches brute-force scoring and terminates early when possible."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.llm.hard_negatives import mine_hard_negatives
from millwright.llm.queries import mined_negatives
from millwright.llm.sorted_lists import SortedLists
from millwright.llm.tables import EMBEDDINGS, read_corpus_table
from tests.support import assert_same_rows, make_df, run_statement

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def reference_hard_negatives(rows):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % 5 == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        scored = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_rank, (score, positive_id, _) in enumerate(
            [row for row in scored if row[2] == anchor_label][:5], start=1
        ):
            candidates = [
                row
                for row in scored
                if row[2] != anchor_label and 50 * score <= 100 * row[0] <= 95 * score
            ]
            for rank, negative in enumerate(candidates[:3], start=1):
                yield anchor_id, positive_id, rank, negative[1], score, negative[
                    0
                ], positive_rank


@pytest.mark.parametrize("seed", range(40))
def test_search_returns_top_k_per_score_window(seed):
    rng = np.random.default_rng(seed)
    n_dims = rng.integers(1, 5)
    max_abs = rng.choice([2, 4, 60])
    vectors = rng.integers(-max_abs, max_abs, (400, n_dims))
    anchor = rng.integers(-2, 3, n_dims)
    scores = vectors @ anchor
    excluded = rng.random(400) < 0.3
    lows, highs = np.sort(rng.choice(scores, (2, 3)), axis=0)
    result = SortedLists(vectors).search(anchor, lows, highs, 3, excluded)
    ranked = [row for row in np.argsort(-scores, kind="stable") if not excluded[row]]
    for window, (low, high) in enumerate(zip(lows, highs)):
        assert (
            list(result.rows[result.windows == window])
            == [row for row in ranked if low <= scores[row] <= high][:3]
        )
    assert (result.scores == scores[result.rows]).all()


def test_search_terminates_early_but_scans_all_threshold_ties():
    vectors = np.random.default_rng(0).normal(0, 100, (50_000, 3)).astype(np.int64)
    window = (np.array([0]), np.array([10**9]))
    no_exclusions = np.zeros(50_000, bool)
    assert (
        SortedLists(vectors)
        .search(np.array([5, -3, 0]), *window, 3, no_exclusions)
        .n_met
        < 1000
    )

    # The sorted list is scanned in reverse, so the tied rows with the lowest indices are visited last.
    vectors[:3000] = [1000, 0, 0]
    result = SortedLists(vectors).search(np.array([1, 0, 0]), *window, 3, no_exclusions)
    assert list(result.rows) == [0, 1, 2] and result.n_met < 7000


@pytest.mark.parametrize("shard_values", [40, 2**18])
def test_mining_matches_brute_force_on_edge_cases(spark, shard_values):
    rng = random.Random(shard_values)
    rows = [
        (vec_id, [rng.randint(-4, 4) / 300 for _ in range(6)], rng.choice("aab"))
        for vec_id in range(-20, 300)
    ]
    rows += [(vec_id, rows[0][1], rng.choice("abc")) for vec_id in range(300, 400)]
    edge_case_vectors = [
        None,
        [],
        [0.01],
        [0.0] * 6,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf],
        [900.0] * 7,
    ]
    rows += [(400 + 5 * i, vector, "a") for i, vector in enumerate(edge_case_vectors)]
    rows += [
        (500, [1.0], None),
        (None, [1.0], "a"),
        (505, [0.01] * 6, "alone"),
        (0, [0.01] * 6, "c"),
        *rows[:12],
    ]
    conflicting_columns = {
        name: F.lit("junk")
        for name in ("id", "score", "cell", "rank", "vector", "is_anchor")
    }
    embeddings_df = (
        make_df(spark, EMBEDDINGS_SCHEMA, rows)
        .withColumns(conflicting_columns)
        .repartition(3)
    )
    mined = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 5 == 0, shard_values=shard_values
    ).collect()
    assert_same_rows(mined, reference_hard_negatives(rows))
    assert len(mined) > 1000 and any(row.positive_score == 0 for row in mined)


def test_query_matches_sql_statement(spark, medium_source):
    mined_df = mined_negatives(read_corpus_table(spark, medium_source, EMBEDDINGS))
    columns, expected = run_statement("mined_negatives", medium_source)
    assert mined_df.columns == columns and expected
    assert_same_rows(mined_df.collect(), expected)


def test_handles_empty_input_and_rejects_overflowing_vectors(spark):
    assert mined_negatives(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="64 bits"):
        mined_negatives(make_df(spark, EMBEDDINGS_SCHEMA, [(0, [-1e30], "a")]))
