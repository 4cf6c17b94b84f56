"""Reference SQL statements for validating job results in DuckDB.

Each ``NAME.sql`` is stored next to its job and is not written for scale. It reads the source tables by name,
and can include another statement or a default word list as a subquery with the placeholder ``${OTHER}``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from millwright.functions.vocabulary import ABBREVIATIONS, ITEM_TERMS, REASON_TERMS


def has_statement(name: str) -> bool:
    """Return whether job ``name`` has a reference SQL statement."""
    return name in _load_templates()


def render_statement(name: str) -> str:
    """Render template ``name`` as a self-contained DuckDB statement, expanding placeholders recursively."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{render_statement(match[1])})",
        _load_templates()[name],
    )


@cache
def _load_templates() -> dict[str, str]:
    terms = [("reason", term) for term in REASON_TERMS] + [
        ("item", term) for term in ITEM_TERMS
    ]
    return {
        "default_abbreviations": _build_values_query(
            "abbreviation, expansion", ABBREVIATIONS.items()
        ),
        "default_terms": _build_values_query("kind, term", terms),
        **{
            path.stem: path.read_text(encoding="utf-8")
            for path in Path(__file__).parent.rglob("*.sql")
        },
    }


def _build_values_query(columns: str, pairs: Iterable[tuple[str, str]]) -> str:
    rows = ", ".join(f"('{first}', '{second}')" for first, second in pairs)
    return f"SELECT * FROM (VALUES {rows}) AS entries({columns})\n"
