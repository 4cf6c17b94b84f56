"""Abbreviation expansion and vocabulary matching on normalized text, whose tokens are separated by single spaces."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.normalization import normalize
from millwright.functions.text import string_map
from millwright.functions.vocabulary import ABBREVIATIONS, MIN_TERM_LENGTH


def split_tokens(text: Column | str) -> Column:
    """Split normalized text into tokens."""
    return F.split(text, " ")


def expand_abbreviations(
    normalized: Column | str, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Replace each abbreviated token with its expansion. Expansion is not recursive."""
    expansions = string_map(abbreviations)
    return F.array_join(
        F.transform(
            split_tokens(normalized), lambda token: F.coalesce(expansions[token], token)
        ),
        " ",
    )


def normalize_and_expand(
    raw: Column | str, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Normalize raw text and expand its abbreviations. Junk values become null."""
    return expand_abbreviations(normalize(raw), abbreviations)


def find_first_phrase(text: Column | str, phrases: Collection[str]) -> Column:
    """Return the leftmost-longest match of ``phrases`` on token boundaries in ``text``, or null."""
    # Group by first character so that each token is compared with only a few phrases.
    suffixes_by_initial = defaultdict(list)
    for phrase in sorted(
        filter(None, set(phrases)), key=lambda phrase: (-len(phrase), phrase)
    ):
        suffixes_by_initial[re.escape(phrase[0])].append(re.escape(phrase[1:]))
    alternation = "|".join(
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )
    return F.regexp_substr(text, F.lit(f"(?<![^ ])(?:{alternation})(?![^ ])"))


def find_first_term(
    normalized: Column | str,
    terms: Collection[str],
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
) -> Column:
    """Return the leftmost token of the expanded text that is in ``terms``, or null.

    Instead of expanding the text, this searches it for every term and every abbreviation that expands to one.
    """
    term_by_variant = {}
    for variant in [*terms, *abbreviations]:
        matches = [
            word
            for word in abbreviations.get(variant, variant).split(" ")
            if word in terms
        ]
        if matches and " " not in variant:
            term_by_variant[variant] = (
                matches[0] if len(matches[0]) >= MIN_TERM_LENGTH else None
            )
    return string_map(term_by_variant)[find_first_phrase(normalized, term_by_variant)]


def standardize(
    raw: Column | str,
    terms: Collection[str],
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
) -> Column:
    """Map raw text to the first vocabulary term it contains. Matching is exact, with no stemming or plurals."""
    return find_first_term(normalize(raw), terms, abbreviations)
