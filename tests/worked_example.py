"""A source dataset small enough to verify by hand, and its expected warehouse tables."""

from tests.support import day, make_purchase_line, make_plan_row

HISTORY = [
    make_plan_row(
        1, "M1", 1, "A", "open", "parts"
    ),  # the order's first row must not count toward the mode
    make_plan_row(2, "M1", 2, "A", "open", " parts\t"),
    make_plan_row(3, "M1", 3, "A", "open", "crew"),  # ties with row 2 for the mode of A
    make_plan_row(
        4, "M1", 4, "A", "done"
    ),  # the activity mode takes precedence over the status mode
    make_plan_row(
        5, "M1", 5, "Z", "void", ""
    ),  # unresolved reason; leaves no gap in the fact numbering
    make_plan_row(6, "M1", None, "B", "done", "weather"),  # a null date sorts last
    make_plan_row(7, "M2", 1, "B", "done", "crew"),
    make_plan_row(8, "M2", 2, "Z", "done", " "),  # falls back to the status mode
    make_plan_row(9, "M2", 2, None, "open"),  # a null activity has no activity mode
    make_plan_row(10, "M9", 1, "C", "open", "crew"),
    make_plan_row(
        11, "M9", 2, "C", "open", "parts"
    ),  # not in the order lookup, but decides the mode for row 9
    make_plan_row(
        12, "M9", 3, None, None, "audit"
    ),  # adds a reason that no fact references
    make_plan_row(13, "M3", 1, "A", "open", "parts"),
    *[
        make_plan_row(14 + start, "R1", start, "A", "open", "parts")
        for start in range(2)
    ],
    *[
        make_plan_row(16 + start, "m1", start, "A", "open", "parts")
        for start in range(2)
    ],
]
ORDERS = [
    {"otm_id": otm_id, "otm_desc": order_number}
    for otm_id, order_number in [(20, "M1"), (10, "M2"), (30, "M3")]
]
PURCHASES = [
    make_purchase_line(1, "MTTO. 500 HRS", "2 filt. de aceite", numero_otm="M1"),
    make_purchase_line(1, "MTTO. 500 HRS", "2 filt. de aceite", numero_otm="M1"),
    make_purchase_line(2, "cambio de motor", "", numero_otm="M9"),
    make_purchase_line(3, None, "Bomba"),
    make_purchase_line(4),
]

DIMENSION = [(1, "parts"), (2, "crew"), (3, "weather"), (4, "audit")]
FACTS = [
    (10, 1, day(2), 3),
    (10, 2, day(2), 1),
    (20, 1, day(2), 1),
    (20, 2, day(3), 2),
    (20, 3, day(4), 2),
    (20, 4, None, 3),
]
CATALOGS = [
    ("item", 1, "bomba"),
    ("item", 2, "filtro"),
    ("motivo_compra", 1, "cambio"),
    ("motivo_compra", 2, "mantenimiento"),
]
