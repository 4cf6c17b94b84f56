"""Synthetic documents, both typical and edge cases, shared by the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = {
    "en": "the and ing tion er ly wh sh of ble".split(),
    "de": "sch ein ung keit ü ß der ich tz pf".split(),
    "ru": "ого ни ст ов ть ы жи пр щ я".split(),
}


def prose(seed: int, n_words: int, language: str = "en") -> str:
    """Generate random pseudo-words from a language's syllables, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


EDGE_CASE_ROWS = [
    (-(2**63), prose(1, 70)),
    (-3, None),
    (-2, ""),
    (-1, " \t\r\n\x0b\x0c "),
    (0, "One ^"),
    (1, "ÉCOLE école İ ΣΑΣ é ́ no break   wide　 \x1c\x85 zero\x00byte 漢字 🙂 ½²"),
    (
        2,
        "It's  2024 --  they'll   pay $3.50!\n\n  <|endoftext|> a<|endoftext|><|endoftext|>  ՘\U00011de0x ",
    ),
    (3, prose(3, 60)),
    (3, prose(3, 60)),
    (3, prose(4, 60)),
    (None, prose(3, 60)),
    (None, None),
    (4, prose(5, 30_000)),
    (5, "x" * 100_000),
    (6, "la " * 5000),
    (2**63 - 1, prose(1, 70)),
]

LONG_TEXT_SUFFIX = prose(11, 60, "ru")
LONG_TEXT = prose(10, 600_000) + "\n" + LONG_TEXT_SUFFIX


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text)`` DataFrame, with a dummy column for each name in ``clashing``."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(2)
    return docs_df.select("*", *[F.lit("junk").alias(name) for name in clashing])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").encode().lower().decode()


def reference_marginals(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute one sequence's marginals with the forward-backward algorithm in log space, one position at a time."""
    forward = np.array(scores, float)
    backward = np.zeros(np.shape(scores))
    for step in range(1, len(scores)):
        forward[step] += np.logaddexp.reduce(forward[step - 1][:, None] + transitions)
        backward[-step - 1] = np.logaddexp.reduce(
            transitions + backward[-step] + scores[-step], axis=1
        )
    return np.exp(forward + backward - np.logaddexp.reduce(forward[-1]))
