"""Tests that line features and scores match a reference and low-quality lines are detected in good documents."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from millwright.llm.line_quality import (
    GOOD,
    train_line_model,
    with_line_quality,
    with_line_statistics,
)
from millwright.llm.queries import line_quality_scores
from millwright.llm.tables import QUALITY_LABELS, read_corpus_table
from millwright.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_marginals,
    prose,
    split_words,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"
CHAR_CLASS_PATTERNS = [
    "[a-z]",
    "$.",
    "[A-Z]",
    "[0-9]",
    "[ \t-\r]",
    "[.,;:?'\"()-]",
    "[^\0-\x7f]",
    "(?s).",
]


def junk(seed, n_words):
    """Generate low-quality text: a pipe-delimited menu for odd seeds, all-caps exclamations for even ones."""
    return (
        prose(seed, n_words).replace(" ", " | ")
        if seed % 2
        else prose(seed, n_words).upper().replace(" ", "!! ")
    )


def reference_line_features(text):
    def quantize_ratio(count, total):
        return math.ceil(15 * math.sqrt(count / max(total, 1)))

    class_by_char = {
        char: next(
            class_id
            for class_id, pattern in enumerate(CHAR_CLASS_PATTERNS)
            if re.match(pattern, char)
        )
        for char in {*text, "\n"}
    }
    lines, words = text.split("\n"), split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts, offset = Counter(trigrams + lines), 0
    for line in lines:
        line_words, char_classes = split_words(line), [
            class_by_char[char] for char in line + "\n"
        ]
        word_sizes, n_words = [len(word.encode()) for word in line_words], len(
            line_words
        )
        features = [
            quantize_ratio(char_classes.count(class_id), len(char_classes))
            for class_id in range(2, 8)
        ]
        features += [
            math.log2(len(char_classes)),
            1.5 * math.log2(n_words + 1),
            sum(word_sizes) / max(n_words, 1),
        ]
        features += [
            quantize_ratio(sum(size <= 3 for size in word_sizes), n_words),
            quantize_ratio(n_words - len(set(line_words)), n_words),
        ]
        features += [
            quantize_ratio(
                sum(left == right for left, right in pairwise(line_words)), n_words
            )
        ]
        features += [
            quantize_ratio(
                sum(
                    counts[trigram] > 1
                    for trigram in trigrams[offset : offset + n_words]
                ),
                n_words,
            )
        ]
        features += [
            2 * math.log2(counts[line]),
            char_classes[0],
            char_classes[-2:][0] if line[-1:].isascii() else 1,
        ]
        offset += n_words
        yield [min(int(value), 15) for value in features]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, (prose if seed % 3 else junk)(seed, 12 + seed % 50))
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(290)] + [
        (1, 1),
        (2, 0),
        (295, None),
        (None, 0),
        (404, 1),
    ]
    docs_df = make_documents_df(
        spark,
        [*rows, rows[0], (None, None)],
        clashing=["line_grades", "is_good", "quality"],
    )
    return train_line_model(
        stage(with_line_statistics(docs_df)),
        make_df(spark, LABELS_SCHEMA, labels),
        passes=12,
    )


def test_scores_match_reference_forward_backward_over_adjacent_lines(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "a\n\n\na\n"),
        (8, junk(1, 30) + "\n" + prose(2, 30, "ru")),
    ]
    docs_df = make_documents_df(
        spark, rows, clashing=["score", "line_scores", "line_lengths"]
    )
    scored = with_line_quality(with_line_statistics(docs_df), model).collect()
    weights = model.weights[:-2].reshape(80, 17, 2)
    assert len(scored) == len(rows)
    for row in scored:
        features = [[16] * 16, *reference_line_features(row.text or ""), [16] * 16]
        assert list(row.line_grades) == [
            value for line in features[1:-1] for value in line
        ]
        scores = [
            weights[
                range(80),
                previous
                + current
                + following
                + [value // bin_width for bin_width in (4, 8) for value in current],
            ].sum(axis=0)
            for previous, current, following in zip(
                features, features[1:], features[2:]
            )
        ]
        good_probs = reference_marginals(scores, model.transitions)[:, GOOD]
        assert row.line_lengths == [
            len(line) + 1 for line in (row.text or "").split("\n")
        ]
        assert row.line_scores == pytest.approx(good_probs, abs=1e-4)
        assert row.score == pytest.approx(
            np.average(good_probs, weights=row.line_lengths), abs=1e-4
        )


def test_detects_low_quality_lines_in_good_document(spark, model):
    passages = [prose(900, 48), junk(901, 36), prose(902, 48)]
    (row,) = with_line_quality(
        with_line_statistics(make_documents_df(spark, [(1, "\n".join(passages))])),
        model,
    ).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 4 + [False] * 3 + [
        True
    ] * 4
    assert row.score == pytest.approx(1 - len(passages[1]) / len(row.text), abs=0.1)
    assert (model.transitions.argmax(axis=1) == [0, 1]).all()


def test_predictions_agree_with_held_out_labels(spark, medium_source):
    labels_df = read_corpus_table(spark, medium_source, QUALITY_LABELS)
    rows = (
        line_quality_scores(spark, medium_source)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.quality == 1])
        > 0.97
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.quality == 0])
        < 0.15
    )


def test_model_trained_without_labels_returns_neutral_scores(spark, empty_corpus):
    stats_df = with_line_statistics(
        make_documents_df(spark, [(1, "some\nlines"), (2, None)])
    )
    untrained_model = train_line_model(stats_df, make_df(spark, LABELS_SCHEMA, []))
    assert [
        row.score for row in with_line_quality(stats_df, untrained_model).collect()
    ] == [0.5, 0.5]
    assert line_quality_scores(spark, empty_corpus).collect() == []
