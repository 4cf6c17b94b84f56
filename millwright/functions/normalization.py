"""Normalization of manually entered Spanish purchase texts.

Normalization has three stages: lowercasing, removing embedded references, and simplifying to plain words.
Each stage is followed by a check for one kind of junk value, and a match rejects the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.text import DIGIT, SPACE, WORD_CHARACTERS, strip, whole_word

# References that do not describe the purchased item: 12/03/24, cd-07, m1234567, and a leading "2 " or "- ".
DATE = whole_word(f"{DIGIT}{{1,2}}[-/]{DIGIT}{{1,2}}[-/]{DIGIT}{{2,4}}")
EQUIPMENT_OR_ORDER = whole_word(f"[a-z]{{2}}-{DIGIT}{{1,3}}|[mr]{DIGIT}{{7}}")
QUANTITY_AND_BULLET = f"^(?:{SPACE}*-?{DIGIT}+{SPACE}+)?-?"

# Junk values, matched against the whole text: 1234567a, 5000km, "ok", "n a".
PART_NUMBER = rf"^{DIGIT}{{6,}}[a-z]?\z"
BARE_NUMBER = rf"^{SPACE}*-?{DIGIT}+k?m?{SPACE}*\z"
TOO_SHORT = r"^.{0,2}\z"
TWO_LETTERS = r"^[a-z] [a-z]\z"

# Accented letters to fold to ASCII. All other accents are preserved.
ACCENT_REPLACEMENTS = {"á": "a", "é": "e", "í": "i", "ó": "o", "ú": "u", "ñ": "n"}


def lowercase_and_strip(text: Column | str) -> Column:
    """Lowercase the text and strip leading and trailing whitespace (stage 1)."""
    return strip(F.lower(text))


def remove_references(text: Column | str) -> Column:
    """Remove dates, equipment codes, order numbers, and a leading quantity and bullet (stage 2)."""
    return _remove_patterns(text, DATE, EQUIPMENT_OR_ORDER, QUANTITY_AND_BULLET)


def simplify_text(text: Column | str) -> Column:
    """Fold accents and collapse non-word characters other than hyphens into single spaces (stage 3)."""
    for accented, unaccented in ACCENT_REPLACEMENTS.items():
        text = F.replace(text, F.lit(accented), F.lit(unaccented))
    return F.trim(F.regexp_replace(text, f"[^{WORD_CHARACTERS}-]+", " "))


def normalize(text: Column | str) -> Column:
    """Normalize ``text`` to plain lowercase words, or null if it is a junk value.

    Junk values are replaced with an empty string, which later stages preserve, instead of being tested with a
    conditional. Each stage then references its input once, so the expression tree does not double with every rule.
    """
    text = _remove_patterns(lowercase_and_strip(text), PART_NUMBER)
    text = _remove_patterns(remove_references(text), BARE_NUMBER)
    text = _remove_patterns(simplify_text(text), TOO_SHORT, TWO_LETTERS)
    return F.nullif(text, F.lit(""))


def _remove_patterns(text: Column | str, *patterns: str) -> Column:
    for pattern in patterns:
        text = F.regexp_replace(text, pattern, "")
    return text
