"""Test reports and checks on tables small enough to verify by hand, each with a tie, a null and a boundary value."""

from __future__ import annotations

import random
from datetime import date

import pytest

from millwright.jobs import JOBS
from tests.support import (
    assert_same_rows,
    day,
    make_purchase_line,
    make_plan_row,
    write_source,
)


def make_history_row(
    src_id,
    order_number,
    start,
    recorded,
    site,
    equipment_code,
    status=None,
    reason=None,
    **extra_fields,
):
    history_fields = {
        "nombre_faena": site,
        "codigo_interno": equipment_code,
        "recorded_at": day(recorded),
    }
    return make_plan_row(
        src_id,
        order_number,
        start,
        "A",
        status,
        reason,
        **history_fields,
        **extra_fields,
    )


# The reschedules are rows 2, 3, 5, 6 and 9. Rows 5 and 9 are imputed with the mode "crew", which wins a tie-break with "parts".
HISTORY = [
    make_history_row(1, "M1", 1, 2, "Norte", "CA-1", fecha_original=day(2)),
    make_history_row(2, "M1", 4, 1, "Norte", "CA-1", reason="parts"),
    make_history_row(3, "M1", 9, 32, "Norte", "CA-2", "REALIZADA", "crew"),
    make_history_row(4, "M2", 9, 31, "Norte", "CA-1"),
    make_history_row(5, "M2", 9, 31, "Norte", "CA-1"),
    make_history_row(6, "M2", 11, 31, "Norte", "CA-2", reason="rain"),
    make_history_row(7, "M3", None, 40, None, None),
    make_history_row(8, "M4", 61, 40, None, "CA-3"),
    make_history_row(9, "M4", None, 39, None, "CA-3"),
    *[
        make_history_row(
            10 + opened_day, f"R{opened_day}", 1, opened_day, "Sur", "CA-1"
        )
        for opened_day in (1, 10, 11)
    ],
    *[
        make_history_row(30 + i, order_number, 1, 62, None, None)
        for i, order_number in enumerate(["m0000007", "m0000007", " M0000008"])
    ],
]
ORDERS = [
    (1, "M1"),
    (2, "M2"),
    (3, "M2"),
    (5, " m3"),
    (4, "m3 "),
    (9, "M0000007"),
    (8, "M0000007"),
    (6, None),
]
PURCHASES = [
    *[
        make_purchase_line(
            1, "cambio", "filtro 1234567", numero_otm="M1", requested_at=day(1)
        )
    ]
    * 2,
    make_purchase_line(
        2, "Cambio", "filt. 1234567", numero_otm="M1", requested_at=day(32)
    ),
    make_purchase_line(3, "cambio", "bomba", numero_otm="M1", requested_at=day(32)),
    make_purchase_line(4, "lavado", "bomba", numero_otm="M3"),
    make_purchase_line(5, None, "1234567"),
    make_purchase_line(6, "motor", "reparacion"),
    make_purchase_line(7, "motor", "eje 7654321"),
    make_purchase_line(8, "", "7654321"),
]
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

EXPECTED_REPORTS = {
    "order_reschedule_summary": [
        ("M1", 2, day(2), day(1), day(9), 7, "crew"),
        ("M2", 2, None, day(9), day(11), None, "rain"),
        ("M3", 0, None, None, None, None, None),
        ("M4", 1, None, day(61), day(61), None, "crew"),
    ],
    "site_month_reschedule_rate": [
        ("site_month", "Norte", JANUARY, 2, 2, 4, 1.0),
        ("site_month", None, None, 1, 0, 0, 0.0),
        ("site_month", None, MARCH, 1, 1, 1, 1.0),
        ("site", "Norte", None, 2, 2, 4, 1.0),
        ("site", None, None, 2, 1, 1, 0.5),
        ("all", None, None, 4, 3, 5, 0.75),
    ],
    "top_rescheduled_equipment": [
        ("Norte", "CA-1", 1, 2, 2, "crew"),
        ("Norte", "CA-2", 2, 2, 2, "crew"),
    ],
    "postponed_backlog": [
        ("Norte", JANUARY, 1, 0, 1),
        ("Norte", date(2024, 1, 9), 1, 1, 1),
        ("Norte", date(2024, 1, 11), 0, 1, 0),
    ],
    "delay_by_reason": [
        ("parts", 1, 1, 3, 3.0, 3),
        ("crew", 3, 2, 5, 2.5, 5),
        ("rain", 1, 1, 2, 2.0, 2),
    ],
    "reason_pareto": [
        ("crew", 3, 3, 1, 3 / 6, 3 / 6),
        ("rain", 2, 2, 2, 2 / 6, 5 / 6),
        ("parts", 1, 1, 3, 1 / 6, 1.0),
    ],
    "reason_transitions": [
        ("parts", "crew", 1, 1.0),
        ("crew", None, 1, 1 / 3),
        ("crew", "rain", 2, 2 / 3),
        ("rain", None, 2, 1.0),
    ],
    "order_plan_as_of": [
        (date(2024, 1, 31), "Norte", None, 2, 2, 0, 0),
        (date(2024, 2, 29), "Norte", None, 1, 1, 0, 0),
        (date(2024, 2, 29), "Norte", "REALIZADA", 1, 1, 0, 0),
        (date(2024, 2, 29), None, None, 2, 0, 1, 1),
    ],
    "order_completion_curve": [
        ("Norte", 31, 2, 1, 1, 0.5),
        (None, 22, 2, 0, 1, 1.0),
        (None, 23, 1, 0, 1, 1.0),
    ],
    "repairs_while_postponed": [("CA-1", 10, 1, 10, 3, 2), ("CA-3", 0, 0, 0, 0, 0)],
    "reason_item_matrix": [
        ("cambio", "filtro", 2, 1, 2 / 3, 4 / 3),
        ("cambio", "bomba", 1, 1, 1 / 3, 2 / 3),
        ("lavado", "bomba", 1, 1, 1.0, 2.0),
    ],
    "item_monthly_demand": [
        ("Norte", "filtro", JANUARY, 1, 0, 1),
        ("Norte", "filtro", FEBRUARY, 1, 1, 2),
        ("Norte", "bomba", FEBRUARY, 1, 0, 1),
    ],
    "purchase_before_reschedule": [
        (2, "M1", 1, 1, day(1), "filtro"),
        (3, "M1", 3, 3, day(32), "bomba"),
        *[
            (src_id, order_number, 0, None, None, None)
            for src_id, order_number in [(5, "M2"), (6, "M2"), (9, "M4")]
        ],
    ],
    "item_reschedule_impact": [
        ("filtro", 1, 1, 1.0, 2.0, 4 / 3),
        ("bomba", 2, 1, 0.5, 1.0, 2 / 3),
    ],
    "unmoved_reschedules": [(5, "M2", day(9), 4, 4)],
    "ambiguous_first_rows": [("M2", day(9), 2, 4, False)],
    "late_history_rows": [(1, "M1", day(1), day(2), day(4), True)],
    "order_lookup_reconciliation": [
        ("M2", "ambiguous", 3, 2, None),
        ("M3", "missing", 1, 0, 4),
        ("M4", "missing", 2, 0, None),
        ("M0000007", "ambiguous", 0, 2, None),
    ],
    "misfiled_orders": [
        ("m0000007", 2, "M0000007", 8),
        (" M0000008", 1, "M0000008", None),
    ],
    "stock_number_items": [("1234567", 1, "1234567", "filtro", 2)],
    "swapped_purchase_texts": [(6, "reparacion", "motor")],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    orders = [
        {"otm_id": otm_id, "otm_desc": order_number} for otm_id, order_number in ORDERS
    ]
    return write_source(
        tmp_path_factory.mktemp("worked"),
        order_history=HISTORY,
        orden_man=orders,
        purchases=PURCHASES,
    )


@pytest.mark.parametrize("job", EXPECTED_REPORTS)
def test_job_returns_expected_rows(spark, source, job):
    assert_same_rows(JOBS[job](spark, source).collect(), EXPECTED_REPORTS[job])


def test_free_text_activity_uses_longest_canonical_prefix_for_mode_and_imputation(
    spark, tmp_path
):
    canonical_rows = [
        make_plan_row(i, f"M{i}", 1, activity)
        for i, activity in enumerate(["Cambio", " cambio aceite"] * 3)
    ]
    variants = [
        ("CAMBIO ACEITE, motor", "crew"),
        ("cambio aceite 2", None),
        ("cambio aceites", None),
        ("cambió", None),
    ]
    variant_rows = [
        make_plan_row(10 + i, "M0", 2, activity, reason=reason)
        for i, (activity, reason) in enumerate(variants)
    ]
    source = write_source(
        tmp_path,
        order_history=[
            *canonical_rows,
            *variant_rows,
            make_plan_row(20, "M0", 2, None),
            make_plan_row(21, "M0", 2, " "),
        ],
    )
    assert_same_rows(
        JOBS["canonical_activities"](spark, source).drop("actividad").collect(),
        [
            (10, "cambio aceite", "crew", "given", "crew"),
            (11, "cambio aceite", "crew", "activity", None),
            (12, "cambio", None, "unresolved", None),
            (13, variants[3][0], None, "unresolved", None),
            (20, None, None, "unresolved", None),
            (21, "", None, "unresolved", None),
        ],
    )


def test_emerging_words_detects_only_injected_trend_in_random_requests(spark, tmp_path):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(400)]
    requests = [(rng.choice(words), rng.randint(1, 730)) for _ in range(1500)]
    requests += [("dron", 548 + 10 * i) for i in range(15)]
    purchases = [
        make_purchase_line(
            10 * request_id + position,
            item=word,
            numero_otm=f"M{request_id}",
            requested_at=day(request_day),
        )
        for request_id, (word, request_day) in enumerate(requests)
        for position in range(6)
    ]
    emerging_words = JOBS["emerging_purchase_words"](
        spark, write_source(tmp_path, purchases=purchases)
    ).collect()
    assert [row[:5] for row in emerging_words] == [
        ("item", "dron", date(2025, 7, 1), 90, 15)
    ]
