"""Unicode-aware helpers for text expressions.

Spark's ``trim`` removes only spaces, and ``\\s``, ``\\w`` and ``\\b`` in its regular expressions are ASCII-only,
which is not enough for manually entered Spanish text.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F, as a string and as a regex character class.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
DIGIT = r"\p{Nd}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Java's lookbehind steps by whole code points only if the pattern itself contains one above U+FFFF.
_SUPPLEMENTARY_LETTER = "\U00010000"


def whole_word(pattern: str) -> str:
    """Wrap ``pattern`` in Unicode word boundaries, so that no letter, number or underscore is adjacent to a match.

    The leading lookahead rules out most positions before the much slower lookbehind runs.
    """
    return f"(?={pattern})(?<![{WORD_CHARACTERS}{_SUPPLEMENTARY_LETTER}])(?:{pattern})(?![{WORD_CHARACTERS}])"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(column: str) -> Column:
    """Strip leading and trailing whitespace from ``column``, returning null if the result is empty."""
    # Fast path: most values start and end with a visible ASCII character, and checking is much cheaper than stripping.
    ascii_checks = [
        f"substring(binary(`{column}`), {pos}, 1) BETWEEN X'21' AND X'7E'"
        for pos in (1, -1)
    ]
    return F.when(F.expr(" AND ".join(ascii_checks)), F.col(column)).otherwise(
        F.nullif(strip(column), F.lit(""))
    )


def is_word(token: Column, min_length: int) -> Column:
    """Check whether ``token`` contains only letters and has at least ``min_length`` of them."""
    return token.rlike(rf"^\p{{L}}{{{min_length},}}\z")


def string_map(entries: Mapping[str, str | None]) -> Column:
    """Build a constant map column from one JSON literal, which Spark constant-folds, instead of a literal per entry."""
    return F.from_json(F.lit(json.dumps(dict(entries))), "MAP<STRING, STRING>")


def character_ngrams(text: Column | str, size: int) -> Column:
    """Extract the distinct character n-grams of length ``size`` from ``text`` in a single pass."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
    )
