"""Document quality filtering based on rule statistics, two hard rules and an isolation forest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    numpy_to_binary,
    count_per_segment,
    ranges_to_mask,
    factorize,
    lengths_to_segment_ids,
    ragged_range,
)
from millwright.llm.batches import Columns, with_batch_columns, with_text_batch_columns
from millwright.llm.isolation_forest import IsolationForest
from millwright.llm.words import Words, byte_class, byte_class_mask
from millwright.operators.lookup import skew_join
from millwright.workspace import stage, staging_scope

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
UNCALIBRATED_THRESHOLD = 0.75

# The characters that each of these statistics counts.
_COUNTED_BYTE_CLASSES = {
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_punctuation": byte_class(rb"[!-/:-@\[-`{-~]"),
}
_UTF8_CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")
STATISTICS = (
    "n_words",
    "word_chars",
    *_COUNTED_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Forest features as (numerator, denominator) pairs. Using ratios keeps length alone from making a text anomalous.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
_PREDICTION_SCHEMA = "base_failed boolean, anomaly_score double, kept boolean"
_SCORE_DECIMALS = 4


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score threshold above which a text is rejected."""

    forest: IsolationForest
    threshold: float

    def verdicts(self, statistics: Columns) -> Columns:
        """Compute ``base_failed``, ``anomaly_score`` and ``kept`` for a batch of statistics."""
        n_words = np.asarray(statistics["n_words"])
        n_repeat_words = np.asarray(statistics["n_repeat_words"])
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        scores = self.forest.scores(_compute_ratios(statistics)).round(_SCORE_DECIMALS)
        return {
            "base_failed": failed,
            "anomaly_score": scores,
            "kept": ~failed & (scores <= self.threshold),
        }


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts over the full ``text`` (all 0 if null), replacing columns with the same names.

    - ``n_words`` and ``word_chars``: words separated by ASCII whitespace, and the code points in them;
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` and ``n_punctuation``: ASCII characters only;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    return with_text_batch_columns(
        docs, _compute_statistics, _STATISTICS_SCHEMA, batch_bytes=2**20
    )


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Fit an isolation forest on good documents and choose the threshold that minimizes errors on all labelled ones.

    Only documents that pass the hard rules are used. A document with multiple labels is good if at least half
    of them are good, and label rows containing a null are ignored. With no bad documents the threshold is at least
    ``UNCALIBRATED_THRESHOLD``, and with fewer than two good ones the forest rejects nothing.

    Args:
        statistics: ``doc_id`` and the columns of :func:`with_rule_statistics`. Scanned multiple times.
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad.
        sample_rows: Maximum number of good documents used to fit the forest, sampled by hash.
    """
    doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg((F.avg("quality") >= 0.5).alias("good"))
    hard_rules_only = QualityModel(IsolationForest(np.zeros((0, len(_RATIOS)))), 1.0)
    with staging_scope(statistics.sparkSession):
        labelled = skew_join(
            statistics.select("doc_id", *STATISTICS), doc_labels, "doc_id", "inner"
        )
        labelled = stage(
            with_quality_predictions(labelled, hard_rules_only).filter(
                "NOT base_failed"
            )
        )
        sample = (
            labelled.filter("good")
            .orderBy(F.xxhash64("doc_id"), *STATISTICS)
            .limit(sample_rows)
            .toArrow()
        )
        if len(sample) < 2:
            return hard_rules_only
        forest = IsolationForest(_compute_ratios(sample))
        by_score = with_quality_predictions(
            labelled, QualityModel(forest, 1.0)
        ).groupBy("anomaly_score")
        # Scores are rounded, so the collected histogram has a bounded size.
        histogram = sorted(
            by_score.agg(F.count_if("good"), F.count_if(~F.col("good"))).collect()
        )
    return QualityModel(forest, find_best_threshold(*np.array(histogram).T))


def with_quality_predictions(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly_score`` and ``kept`` to the output of :func:`with_rule_statistics`.

    A text fails the hard rules if it is null, has fewer than 50 words, or has over half its words in repeated trigrams.
    It is kept if it passes the hard rules and its score does not exceed the model's threshold.
    """
    return with_batch_columns(
        statistics,
        F.struct(*STATISTICS),
        lambda batch: [model.verdicts(pa.RecordBatch.from_struct_array(batch))],
        _PREDICTION_SCHEMA,
    )


def predict_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the columns of :func:`with_quality_predictions` directly from ``text``, in one pass and without a shuffle."""
    return with_text_batch_columns(
        docs,
        lambda texts: model.verdicts(_compute_statistics(texts)),
        _PREDICTION_SCHEMA,
        batch_bytes=2**20,
    )


def find_best_threshold(
    scores: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
) -> float:
    """Return the midpoint between ascending ``scores`` that misclassifies the fewest rows, the highest one on ties."""
    if not n_bad.any():
        return max(UNCALIBRATED_THRESHOLD, float(scores[-1]))
    errors = np.cumsum(n_bad) + (n_good.sum() - np.cumsum(n_good))
    best_index = np.flatnonzero(errors == errors.min())[-1]
    return float(np.append(scores, 1.0)[best_index : best_index + 2].mean())


def _compute_ratios(statistics: Columns | pa.Table) -> np.ndarray:
    return np.column_stack(
        [
            np.asarray(statistics[numerator]) / np.maximum(statistics[denominator], 1)
            for numerator, denominator in _RATIOS
        ]
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    words = Words(texts)

    def count_bytes(char_class: bytes) -> np.ndarray:
        return count_per_segment(
            byte_class_mask(words.data, char_class), words.text_offsets
        )

    word_bytes = np.bincount(
        words.owners, words.ends - words.starts, len(texts)
    ).astype(np.int64)
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(_UTF8_CONTINUATION_BYTES),
        **{
            name: count_bytes(char_class)
            for name, char_class in _COUNTED_BYTE_CLASSES.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_per_segment(
            _repeated_trigram_mask(words), words.offsets
        ),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(words.starts, offsets)) > 0
    doc_indices = lengths_to_segment_ids(
        np.diff(np.searchsorted(offsets, words.text_offsets))
    )[has_word]
    distinct_lines = np.unique(
        doc_indices << 32 | factorize(numpy_to_binary(offsets, words.data))[has_word]
    )
    return np.bincount(doc_indices, minlength=len(words.counts)), np.bincount(
        distinct_lines >> 32, minlength=len(words.counts)
    )


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    starts = ragged_range(words.offsets[:-1], np.maximum(words.counts - 2, 0))
    groups = words.owners[starts]
    for shift in range(3):
        groups = factorize(groups << 32 | words.ids[starts + shift])
        is_repeated = np.bincount(groups)[groups] > 1
        starts = starts[is_repeated]
        groups = groups[is_repeated]
    return ranges_to_mask(starts, starts + 3, len(words))
