"""Language-independent statistics for each line of a text, quantized to small integer grades."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from millwright.llm.arrays import (
    numpy_to_binary,
    factorize,
    lengths_to_segment_ids,
    run_start_mask,
)
from millwright.llm.words import Words

# Every statistic is quantized to a grade from 0 to this value, inclusive.
MAX_GRADE = 15

# Each byte is assigned to the first matching category.
_BYTE_CATEGORIES = {
    "small": rb"[a-z]",
    "continuation": rb"[\x80-\xBF]",
    "capital": rb"[A-Z]",
    "digit": rb"[0-9]",
    "space": rb"[\x20\x09-\x0D]",
    "punctuation": rb"""[.,;:?'"()-]""",
    "beyond_ascii": rb"[\xC0-\xFF]",
    "symbol": rb"[\x00-\x7F]",
}
_BYTE_TO_CATEGORY = bytes(
    next(
        category
        for category, pattern in enumerate(_BYTE_CATEGORIES.values())
        if re.match(pattern, bytes([value]))
    )
    for value in range(256)
)
_RATIO_CATEGORIES = list(_BYTE_CATEGORIES)[2:]
_SHORT_WORD_BYTES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

STATISTICS = (
    *_RATIO_CATEGORIES,
    "characters",
    "words",
    "word_length",
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
    "copies",
    "opening",
    "closing",
)


def grade_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's line offset, each line's character count (with its line feed) and a row of grades per line.

    Lines end at line feeds and at the end of the text, so a null or empty text is one empty line.
    """
    words = Words(texts)
    line_boundaries = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    offsets = np.searchsorted(line_boundaries, words.text_offsets)
    n_lines = len(line_boundaries) - 1
    categories = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CATEGORY), np.uint8
    )
    non_lowercase = np.flatnonzero(categories)
    flat_indices = (
        lengths_to_segment_ids(np.diff(np.searchsorted(non_lowercase, line_boundaries)))
        * len(_BYTE_CATEGORIES)
        + categories[non_lowercase]
    )
    counts = dict(
        zip(
            _BYTE_CATEGORIES,
            np.bincount(flat_indices, minlength=n_lines * len(_BYTE_CATEGORIES))
            .reshape(n_lines, -1)
            .T,
        )
    )
    n_chars = np.diff(line_boundaries) - counts["continuation"]

    n_words = np.diff(np.searchsorted(words.starts, line_boundaries))
    word_bytes = words.ends - words.starts
    line_ids = lengths_to_segment_ids(n_words)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids, values, n_lines) / np.maximum(n_words, 1)

    content_ids = factorize(numpy_to_binary(line_boundaries, words.data))
    grades = {
        category: _ratio_to_grade(counts[category] / n_chars)
        for category in _RATIO_CATEGORIES
    } | {
        "characters": np.log2(n_chars),
        "words": 1.5 * np.log2(n_words + 1),
        "word_length": mean_per_line(word_bytes),
        "short_words": _ratio_to_grade(mean_per_line(word_bytes <= _SHORT_WORD_BYTES)),
        "repeated_words": _ratio_to_grade(
            mean_per_line(~run_start_mask(np.sort(line_ids << 32 | words.ids)))
        ),
        "doubled_words": _ratio_to_grade(
            mean_per_line(~run_start_mask(line_ids << 32 | words.ids))
        ),
        "repeated_phrases": _ratio_to_grade(
            mean_per_line(_starts_repeated_trigram(words))
        ),
        "copies": 2
        * np.log2(
            _occurrence_counts(
                lengths_to_segment_ids(np.diff(offsets)) << 32 | content_ids
            )
        ),
        "opening": categories[line_boundaries[:-1]],
        "closing": categories[
            np.maximum(line_boundaries[1:] - 2, line_boundaries[:-1])
        ],
    }
    columns = [
        np.minimum(grades[name], MAX_GRADE).astype(np.uint8) for name in STATISTICS
    ]
    return offsets, n_chars, np.column_stack(columns)


def _starts_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words that start a trigram occurring more than once in the same text."""
    ids = np.pad(words.ids.astype(np.uint64), (0, 2))
    trigram_hashes = words.owners.astype(np.uint64)
    for shift in range(3):
        trigram_hashes = (
            trigram_hashes * _HASH_MULTIPLIER + ids[shift : shift + len(words)]
        )
    valid_starts = np.flatnonzero(
        np.arange(len(words)) + 2 < words.offsets[1:][words.owners]
    )
    mask = np.zeros(len(words), bool)
    mask[valid_starts] = _occurrence_counts(trigram_hashes[valid_starts]) > 1
    return mask


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    groups = factorize(values)
    return np.bincount(groups)[groups]


def _ratio_to_grade(ratios: np.ndarray) -> np.ndarray:
    """Quantize ratios on a square-root scale for finer resolution near zero. Only a ratio of 0 maps to grade 0."""
    return np.ceil(MAX_GRADE * np.sqrt(ratios))
