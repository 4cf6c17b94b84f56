"""Tests that rule statistics are exact and the calibrated isolation forest rejects low-quality text the hard rules miss."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from millwright.llm.isolation_forest import IsolationForest
from millwright.llm.quality import (
    find_best_threshold,
    fit_quality_model,
    predict_quality,
    with_rule_statistics,
)
from millwright.llm.queries import quality_verdicts
from millwright.llm.tables import QUALITY_LABELS, TEXTS, read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, split_words
from tests.support import assert_same_rows, make_df


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark, odd_corpus):
    rows = quality_verdicts(spark, odd_corpus).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [
            (doc_id, *reference_statistics(text or ""))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_model_without_labels_applies_only_hard_rules_at_exact_thresholds(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words,
        unique_words[1:],
        ["la"] * 25 + unique_words[:25],
        ["la"] * 26 + unique_words[:25],
        ["a\n \n \na\r\na\nb\nb\nb"],
    ]
    docs_df = make_documents_df(
        spark, enumerate(map(" ".join, texts)), clashing=["kept", "n_words", "good"]
    )
    stats_df = with_rule_statistics(docs_df)
    model = fit_quality_model(stats_df, make_df(spark, "doc_id long, quality int", []))
    assert [row.kept for row in sorted(predict_quality(docs_df, model).collect())] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert [row.n_dup_lines for row in sorted(stats_df.collect())] == [0, 0, 0, 0, 3]


def test_predictions_agree_with_held_out_labels(spark, medium_source):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_source, table)
        for table in (TEXTS, QUALITY_LABELS)
    )
    model = fit_quality_model(
        with_rule_statistics(docs_df), labels_df.filter("doc_id % 2 = 0")
    )
    predictions = (
        predict_quality(docs_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in predictions if row.quality == 1]) > 0.97
    assert np.mean([row.kept for row in predictions if row.quality == 0]) < 0.15


def reference_anomaly_scores(train_rows, rows, n_trees=100):
    """Score rows one at a time using nested-tuple trees built from the same random draws as IsolationForest."""
    rng = np.random.default_rng(0)
    sample_size = min(256, len(train_rows))

    def average_path_length(n_rows):
        return (
            2 * sum(1 / i for i in range(1, n_rows)) - 2 * (n_rows - 1) / n_rows
            if n_rows
            else 0
        )

    def build_tree(node_rows, depth):
        candidate_features = [
            feature
            for feature, values in enumerate(zip(*node_rows))
            if len(set(values)) > 1
        ]
        if 2**depth >= sample_size or not candidate_features:
            return depth + average_path_length(len(node_rows))
        feature = candidate_features[rng.integers(len(candidate_features))]
        low, *_, high = sorted(row[feature] for row in node_rows)
        split = rng.uniform(low, high)
        children = [
            build_tree(
                [row for row in node_rows if (row[feature] > split) == is_right],
                depth + 1,
            )
            for is_right in (False, True)
        ]
        return feature, low, high, split, children

    def path_length(node, row, depth=1):
        if not isinstance(node, tuple):
            return node
        feature, low, high, split, children = node
        is_far_out_of_range = max(low - row[feature], row[feature] - high) > high - low
        return (
            depth
            if is_far_out_of_range
            else path_length(children[row[feature] > split], row, depth + 1)
        )

    subsamples = (
        rng.choice(len(train_rows), sample_size, replace=False) for _ in range(n_trees)
    )
    trees = [build_tree([train_rows[i] for i in indices], 0) for indices in subsamples]
    return [
        2
        ** (
            -np.mean([path_length(tree, row) for tree in trees])
            / average_path_length(sample_size)
        )
        for row in rows
    ]


def test_isolation_forest_scores_match_reference():
    rows = np.random.default_rng(1).standard_cauchy((400, 3)).tolist()
    scores = IsolationForest(np.array(rows[:300])).scores(np.array(rows))
    assert scores == pytest.approx(reference_anomaly_scores(rows[:300], rows))


def test_calibrated_threshold_minimizes_classification_errors(spark, medium_source):
    labels_df = read_corpus_table(spark, medium_source, QUALITY_LABELS)
    rows = (
        quality_verdicts(spark, medium_source)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    scores, predictions, labels = (
        np.array([row[name] for row in rows], float)
        for name in ("anomaly_score", "kept", "quality")
    )
    assert scores[predictions == 1].max() < scores[predictions == 0].min()
    assert np.nansum(abs(predictions - labels)) == min(
        np.nansum(abs((scores <= threshold) - labels)) for threshold in [0, *scores]
    )


def test_keeps_identical_good_documents(spark):
    docs_df = make_documents_df(spark, [(doc_id, prose(0, 80)) for doc_id in range(3)])
    model = fit_quality_model(
        with_rule_statistics(docs_df),
        make_df(spark, "doc_id long, quality int", [(0, 1), (1, 1)]),
    )
    assert all(row.kept for row in predict_quality(docs_df, model).collect())


def test_anomaly_score_increases_with_distance_from_training_data():
    forest = IsolationForest(np.random.default_rng(0).normal(size=(2000, 3)))
    scores = forest.scores(
        np.array([[0, 0, 0], [2, 0, 0], [4, 0, 0], [40, 0, 0], [40, 40, 40]])
    )
    assert (np.diff(scores) > 0).all() and 0 < scores[0] < 0.5 < scores[-1] < 1


def test_best_threshold_uses_highest_score_gap_when_errors_tie():
    scores, n_good, n_bad = np.array([[0.3, 0.4, 0.5, 0.7], [9, 0, 1, 0], [0, 1, 0, 5]])
    assert find_best_threshold(scores, n_good, n_bad) == pytest.approx(0.6)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert quality_verdicts(spark, empty_corpus).collect() == []
