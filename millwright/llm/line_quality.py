"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

A line's features are its own statistics and those of the previous and next lines. Labels are document-level, so lines
inherit their document's label, and some documents are concatenated to give the CRF examples of label transitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    numpy_to_binary,
    binary_to_numpy,
    list_to_numpy,
    numpy_to_list,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_arrays,
)
from millwright.llm.batches import (
    Columns,
    map_groups,
    slice_texts,
    with_batch_columns,
    with_text_batch_columns,
)
from millwright.llm.crf import ChainCRF, Examples, Features, train_crf
from millwright.llm.line_statistics import STATISTICS, MAX_GRADE, grade_lines
from millwright.operators.lookup import skew_join
from millwright.operators.skew import repartition_evenly
from millwright.workspace import stage, staging_scope

BAD, GOOD = LABELS = range(2)

_NO_NEIGHBOUR = MAX_GRADE + 1
# A line's own grades are also binned at these widths, so that rare grades share weights with nearby ones.
_BANDS = (4, 8)
# Start offset of the feature slots for each statistic of the previous, current and next line, then for each band.
_FEATURE_SLOT_OFFSETS = (
    len(LABELS)
    * (_NO_NEIGHBOUR + 1)
    * np.arange((3 + len(_BANDS)) * len(STATISTICS) + 1)
).astype("u2")
_LINES_PER_SHARD = 20_000
_SPLICE_ONE_IN_N = 3


def with_line_statistics(docs: DataFrame) -> DataFrame:
    """Add ``line_lengths`` and packed ``line_grades`` for the full ``text``, replacing columns with the same names.

    Training and scoring need nothing else from the text, so they can share one pass over the corpus.
    """

    def compute_line_statistics(texts: pa.Array) -> Columns:
        offsets, lengths, grades = grade_lines(texts)
        packed = numpy_to_binary(offsets * len(STATISTICS), grades.ravel())
        return {"line_lengths": numpy_to_list(offsets, lengths), "line_grades": packed}

    return with_text_batch_columns(
        docs, compute_line_statistics, "line_lengths array<int>, line_grades binary"
    )


def train_line_model(
    statistics: DataFrame, labels: DataFrame, passes: int = 30, reg_param: float = 1.0
) -> ChainCRF:
    """Train the CRF on every line of every labelled document, without sampling.

    Unlabelled documents, null labels and labels with no matching document are dropped. Rows are deduplicated, and a
    document with both labels counts once per label. With no training data, every line gets a probability of 0.5.

    Args:
        statistics: Materialized output of :func:`with_line_statistics`, with ``doc_id``.
        labels: ``doc_id`` and ``quality``, which is 1 for a good document and any other number for a bad one.
        passes: Maximum number of passes over the labelled lines.
        reg_param: Regularization strength.
    """
    binary_labels = (
        labels.select("doc_id", (F.col("quality") == 1).alias("is_good"))
        .dropna()
        .distinct()
    )
    with staging_scope(statistics.sparkSession):
        labelled = skew_join(
            statistics.select("doc_id", "line_grades"),
            stage(binary_labels),
            "doc_id",
            "inner",
        ).distinct()
        labelled = stage(
            labelled.select(
                F.xxhash64(*labelled.columns).alias("draw"), "line_grades", "is_good"
            )
        )
        n_lines = (
            labelled.agg(F.sum(F.octet_length("line_grades"))).first()[0] or 1
        ) / len(STATISTICS)
        shards = repartition_evenly(
            labelled.withColumn(
                "shard", F.pmod("draw", math.ceil(n_lines / _LINES_PER_SHARD))
            ),
            "shard",
        )
        examples = stage(
            map_groups(shards, "shard", _build_training_sequences, "arrays binary")
        )
        return train_crf(
            examples, int(_FEATURE_SLOT_OFFSETS[-1]), len(LABELS), passes, reg_param
        )


def with_line_quality(statistics: DataFrame, model: ChainCRF) -> DataFrame:
    """Add quality scores to the output of :func:`with_line_statistics`, replacing columns with the same names.

    - ``line_scores``: the marginal probability that each line is good, given all lines of its text;
    - ``score``: their mean weighted by line length, counted in characters plus one for the line terminator.

    A null or empty text is scored as one empty line, and identical texts get identical scores.
    """
    input_col = F.struct("line_lengths", "line_grades")
    return with_batch_columns(
        statistics,
        input_col,
        partial(_score_lines, model),
        "line_scores array<float>, score double",
    )


def line_features(grades: np.ndarray, lengths: np.ndarray) -> Features:
    """Build features for concatenated sequences of lines, with one slot per grade of a line and its neighbours."""
    prev_grades = np.roll(grades, 1, axis=0)
    next_grades = np.roll(grades, -1, axis=0)
    offsets = lengths_to_offsets(lengths)
    prev_grades[offsets[:-1]] = next_grades[offsets[1:] - 1] = _NO_NEIGHBOUR
    slots = _FEATURE_SLOT_OFFSETS[:-1] + len(LABELS) * np.hstack(
        [prev_grades, grades, next_grades, *[grades // width for width in _BANDS]]
    )
    return slots.shape[1] * np.arange(len(slots) + 1), slots.ravel()


def _build_training_sequences(shard: Mapping[str, pa.Array]) -> Columns:
    order = np.argsort(hashes := shard["draw"].to_numpy())
    n_lines, grades = _unpacked(shard["line_grades"].take(order))
    is_sequence_start = np.append(
        True, (hashes[order[1:]] >> 32) % _SPLICE_ONE_IN_N != 0
    )
    lengths = np.add.reduceat(n_lines, np.flatnonzero(is_sequence_start))
    labels = np.repeat(
        np.where(shard["is_good"].to_numpy(zero_copy_only=False)[order], GOOD, BAD),
        n_lines,
    )
    examples = Examples(
        *line_features(grades, lengths), np.arange(len(labels)), labels, lengths
    )
    return {"arrays": [pack_arrays(*examples)]}


def _score_lines(model: ChainCRF, docs: pa.StructArray) -> Iterator[Columns]:
    line_lengths, line_grades = docs.flatten()
    for chunk in slice_texts(line_grades):
        n_lines, grades = _unpacked(line_grades[chunk])
        good_probs = model.marginals(
            model.scores(line_features(grades, n_lines)), n_lines
        )[:, GOOD]
        (offsets, weights), doc_indices = list_to_numpy(
            line_lengths[chunk]
        ), lengths_to_segment_ids(n_lines)
        score = np.bincount(doc_indices, good_probs * weights) / np.bincount(
            doc_indices, weights
        )
        yield {
            "line_scores": numpy_to_list(offsets, good_probs),
            "score": score.clip(0, 1),
        }


def _unpacked(line_grades: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets, grades = binary_to_numpy(line_grades)
    return np.diff(offsets) // len(STATISTICS), grades.reshape(-1, len(STATISTICS))
