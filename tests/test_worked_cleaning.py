"""Test text cleaning and reason imputation on tables small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from millwright.jobs import JOBS
from tests.support import day, make_purchase_line, make_plan_row, write_source

ONE, TWO = "M0000001", "M2"
PART = "falta repuesto"
PARTS = "Falta repuestos"
RAIN = "lluvia"
WHY = "motivo_compra"
WHAT = "item_material_o_servicio"


def make_history_row(
    src_id,
    order_number,
    start,
    recorded,
    activity=None,
    status=None,
    reason=None,
    original=None,
):
    extra_fields = {
        "nombre_faena": "Norte" if order_number == ONE else None,
        "fecha_original": day(original),
    }
    return make_plan_row(
        src_id,
        order_number,
        start,
        activity,
        status,
        reason,
        recorded_at=day(recorded),
        **extra_fields,
    )


# Rows 1 and 6 are first in their orders by tie-break. The mode is PARTS for activity A (by tie-break) and PART for status "open".
HISTORY = [
    make_history_row(1, ONE, 1, 1, "A", "open", RAIN),
    make_history_row(2, ONE, 1, 2, "A", "open", f" {PART} ", original=2),
    make_history_row(3, ONE, 5, 31, "A", "open", PARTS, original=2),
    make_history_row(4, ONE, 6, 31, "A", "late", "", original=2),
    make_history_row(5, ONE, None, 32, "A", "late", original=2),
    make_history_row(6, TWO, 1, 1),
    make_history_row(7, TWO, 2, 32, None, "open", PART, original=2),
    make_history_row(8, TWO, 2, 61, None, "open"),
    make_history_row(9, TWO, 3, 62, reason=RAIN),
    make_history_row(10, TWO, 1, 63),
    *[make_history_row(src_id, TWO, 4, 64, "B", reason=RAIN) for src_id in (11, 12)],
]
CHANGES = [
    {
        **make_plan_row(3, ONE, 5, reason="hielo"),
        "change_id": 1,
        "op": "U",
        "received_at": day(70),
    },
    {
        **make_plan_row(13, ONE, 7, reason="viento"),
        "change_id": 2,
        "op": "I",
        "received_at": day(70),
    },
]
TEXTS_BY_LINE = {
    1: ("Camb. y lavado CA-12 29/2/24", "2 filt. de aceite"),
    2: ("motor m0000001", "bombas"),
    3: ("30-2-2024 r0000002 xm0000009", "bombas"),
    4: ("", "1234567a"),
    5: (None, "eje"),
    6: (None, "eje"),
    7: (None, None),
    8: ("500km", "a b"),
    9: ("cabmio calib", None),
}
ORDER_BY_LINE = {1: ONE, 2: "R0000002", 3: "M0000003"}
LINES_WITHOUT_TERMS = (2, 3, 4, 8, 9)
LABELS = [
    (1, "aceite"),
    (1, "filtro"),
    (2, "bomba"),
    (5, "eje"),
    (6, "eje"),
    (6, None),
    (404, "turbo"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    lines = [
        make_purchase_line(
            line_id, *TEXTS_BY_LINE[line_id], numero_otm=ORDER_BY_LINE.get(line_id)
        )
        for line_id in (1, *TEXTS_BY_LINE)
    ]
    reviews = [
        {"review_id": review_id, "line_id": line_id, "item_label": label}
        for review_id, (line_id, label) in enumerate(LABELS)
    ]
    tables = {
        "order_history": HISTORY,
        "history_changes": CHANGES,
        "purchases": lines,
        "purchase_reviews": reviews,
    }
    return write_source(tmp_path_factory.mktemp("cleaning"), **tables)


def test_vocabulary_coverage_lists_every_term_with_usage_counts(spark, source):
    rows = JOBS["vocabulary_coverage"](spark, source).collect()
    assert len(rows) == 126
    assert {row.term: row[2:] for row in rows if any(row[2:])} == {
        **{"cambio": (1, 0, 0), "filtro": (1, 0, 0), "eje": (2, 0, 0)},
        **{"lavado": (0, 1, 0), "aceite": (0, 1, 0), "motor": (0, 0, 1)},
    }
