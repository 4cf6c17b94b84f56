"""Corpus fixtures for end-to-end query tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from millwright.llm.tables import BENCHMARK, DOCUMENTS, QUALITY_LABELS
from tests.llm.corpus import LONG_TEXT_SUFFIX, LONG_TEXT, EDGE_CASE_ROWS, prose
from tests.support import write_rows


def write_corpus(folder: Path, documents=(), labels=(), benchmark=()) -> str:
    for table, rows in (
        (DOCUMENTS, documents),
        (QUALITY_LABELS, labels),
        (BENCHMARK, benchmark),
    ):
        write_rows(
            folder / f"{table.name}.parquet",
            table,
            [dict(zip(table.columns, row)) for row in rows],
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    benchmark_items = [
        ("10", prose(3, 24).upper()),
        ("9", prose(3, 12)),
        ("9", prose(1, 30)),
        ("short", "they-LL pay"),
        ("word", "la"),
        (None, "one"),
        ("blank", " ... "),
        ("null", None),
    ]
    labels = [(3, 1), (3, 1), (3, 0), (4, 1), (5, None), (None, 0), (404, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, labels, benchmark_items
    )


@pytest.fixture(scope="session")
def long_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    rows = [
        (1, f"{prose(12, 60, 'de')} {LONG_TEXT_SUFFIX}"),
        (2, LONG_TEXT),
        (3, "after"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("long"), rows, benchmark=[("last", LONG_TEXT_SUFFIX)]
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))
