"""Small synthetic source tables with far more edge cases than real data.

The history is skewed: a third of it belongs to one order, mostly as duplicates of one row. Ties on dates, vote counts
and ids are common, any column may be null, and texts contain characters that regex engines handle differently.
"""

from __future__ import annotations

import random
from datetime import datetime

from millwright.sources.schemas import PLAN_FIELDS

HOT_ORDER = "M0000017"
ORDERS = [f"{prefix}{number:07}" for prefix in "MMMR" for number in range(1, 40)]
EDGE_CASE_ORDERS = [
    None,
    "",
    "M",
    "m0000003",
    " M0000004",
    "M0000005 ",
    "M00000060",
    "M\U0001f527",
    "M\uff10",
]

# In the tests' time zone, the second falls in a daylight saving gap and the third in an overlap.
TIMESTAMPS = [
    datetime(2023, 3, 1, 8),
    datetime(2024, 9, 8, 0, 30),
    datetime(2024, 4, 6, 23, 30),
    datetime(2024, 9, 8, 0, 30, 0, 1),
    datetime(2024, 10, 8, 6),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 2, 10, 12),
]
START_TIMES = [*TIMESTAMPS, None, datetime(1970, 1, 1), datetime(2099, 12, 31)]

REASONS = [
    *[None] * 12,
    *["Falta de repuesto", "Clima adverso"] * 3,
    *[
        "",
        " \t",
        "\xa0",
        "\u200b",
        "\x1c Clima adverso\u2003",
        "clima adverso.",
        "Clima adveros",
        "Clma adveros",
    ],
    *[
        "FALTA DE REPUESTO",
        "Falta de repuestos",
        "Falta de\nrepuesto",
        "Gru\u0301a",
        "Grúa",
        "ok",
        "1234567",
    ],
    *["\U0001f6a7 obra", "\uff01 obra", "nota " * 80 + "uno", "nota " * 80 + "una"],
]
WORDS = [
    *"filtro aceite bomba kit FILT. válvula Piñón sello cambio MTTO rep lavado de aire".split()
    * 2,
    *"filtros fitlro bomb valvulas sellos cambios grasa foco oil mp tran flex camb-filt kit_sello desagüe".split(),
    *"12/03/24 31-02-2024 1/1/124 2024-03-12 1/1/11/2/2/22 CD-07 cd-1234 ñca-12 M0000002 r0000003 M00000060".split(),
    *"2 -3 - 5000km 1234567A 7654321 7654321 n a ½".split(),
    *[
        "va\u0301lvula",
        "\U0001f527",
        "\U0001d41a1/2/24",
        "\uff11\uff12\uff13\uff14\uff15\uff16",
        "\u200b",
        "",
    ],
]
SEPARATORS = [" "] * 8 + ["/", "\t", "\r\n", "\xa0", "\x1f", ", ", "-"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table, deterministically for a given seed."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    purchases = _generate_purchases(rng)
    order_numbers = (
        rng.choices(ORDERS, k=70)
        + EDGE_CASE_ORDERS
        + [HOT_ORDER] * 2
        + [order.lower() for order in ORDERS[:9]]
    )
    return {
        "order_history": history,
        "orden_man": [
            {"otm_id": 900 - index, "otm_desc": number}
            for index, number in enumerate(order_numbers)
        ],
        "purchases": purchases,
        "purchase_reviews": [
            {
                "review_id": index,
                "line_id": rng.randrange(450),
                "item_label": rng.choice(["filtro", "grasa", None]),
            }
            for index in range(200)
        ],
        "history_changes": _generate_changes(rng, [row["src_id"] for row in history]),
        "history_dump": _generate_dump(rng),
        "extra_terms": [
            {"term": term, "kind": kind}
            for term in [
                "grasa",
                "grasa",
                "filtro de",
                "filtro de aire",
                "de",
                " foco",
                "Foco",
                "a.",
                "",
                None,
            ]
            for kind in ["item", "other", None]
        ]
        + [{"term": "mantenimiento preventivo", "kind": "reason"}],
        "extra_abbreviations": [
            {"abbreviation": abbreviation, "expansion": expansion}
            for abbreviation, expansion in [
                *[
                    ("mp", "mantenimiento preventivo"),
                    ("tran", "transporte"),
                    ("tran", "transmision"),
                    ("oil", "filt"),
                ],
                *[
                    ("flex", "manguera"),
                    ("rep", ""),
                    ("filt", None),
                    (None, "kit"),
                    ("", "kit"),
                    ("FOCO", "kit"),
                ],
            ]
        ],
    }


def _fields(rng: random.Random) -> dict:
    return {
        "nombre_faena": rng.choice(["Norte", "Norte", "NORTE", "Sur", "", None]),
        "codigo_interno": rng.choice(
            [f"CD-{number:02}" for number in range(13)] + ["CD-01"] * 9 + ["", None]
        ),
        "actividad": rng.choice(
            ["Pauta"] * 4 + ["Engrase", "", None, f"Otra {rng.randrange(30)}"]
        ),
        "estado_actividad": rng.choice(
            ["Programada", "En espera", "", None, f"Estado {rng.randrange(40)}"]
        ),
        "fecha_original": rng.choice(START_TIMES),
        "numero_otm": rng.choice(ORDERS + EDGE_CASE_ORDERS * 2 + [HOT_ORDER] * 40),
        "fecha_inicio": rng.choice(START_TIMES),
        "motivo_no_cumplimiento": rng.choice(
            [*REASONS, *[f"nota suelta {rng.randrange(10**5)}"] * 5]
        ),
    }


def _generate_history(rng: random.Random) -> list[dict]:
    rows = [{**_fields(rng), "recorded_at": rng.choice(TIMESTAMPS)} for _ in range(450)]
    for recent_row in rows[-25:]:
        recent_row.update(
            numero_otm=f"M00009{rng.randrange(10, 25)}",
            recorded_at=rng.choice(TIMESTAMPS[-2:]),
        )
    rows += rng.choices(rows, k=30) + [{**rows[0], "numero_otm": HOT_ORDER}] * 120
    return [
        {**row, "src_id": src_id}
        for row, src_id in zip(rows, rng.sample(range(-50, 900), len(rows)))
    ]


def _generate_changes(rng: random.Random, src_ids: list[int]) -> list[dict]:
    target_ids = [*rng.sample(src_ids, 60), *range(1000, 1030), None]
    changes = [
        {
            **_fields(rng),
            "change_id": change_id,
            "op": rng.choice([*"IUUUDDu", None]),
            "received_at": datetime(2026, 1, rng.randint(1, 3), rng.choice([0, 23])),
            "src_id": rng.choice(target_ids),
        }
        for change_id in range(-5, 200)
    ]
    return changes + rng.choices(changes, k=20)


def _generate_text(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return None
    text = "".join(
        rng.choice(WORDS) + rng.choice(SEPARATORS)
        for _ in range(rng.choice([1, 1, 2, 2, 3, 5]))
    )
    return text[:-1] if rng.random() < 0.8 else text


def _generate_purchases(rng: random.Random) -> list[dict]:
    lines = [
        {
            "line_id": line_id,
            "numero_otm": rng.choice(ORDERS + EDGE_CASE_ORDERS + [HOT_ORDER] * 70),
            "requested_at": rng.choice([*TIMESTAMPS, None]),
            "motivo_compra": _generate_text(rng),
            "item_material_o_servicio": _generate_text(rng),
        }
        for line_id in range(400)
    ]
    lines[1]["item_material_o_servicio"] = "nota larga " * 3000 + "turbo 01/02/23"
    for recent_line in lines[2:10]:
        recent_line.update(motivo_compra="arriendo", requested_at=TIMESTAMPS[-1])
    return lines + rng.choices(lines, k=20) + [lines[0]] * 200


def _generate_dump(rng: random.Random) -> list[dict]:
    texts = [
        "Norte",
        "",
        " ",
        r"\N",
        r"\\N",
        r"a\tb\nc\rd",
        r"a\\tb",
        r"a\\\tb",
        r"\x",
        "fin\\",
        '"a',
        r"x\N",
    ]
    valid_dates = [
        "2024-02-29 23:59:59",
        "2024-09-08 00:30:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        r"\N",
    ]
    invalid_dates = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "",
    ]
    invalid_dates += [
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00 ",
        r"2024-01-01 00:00:00\n",
        "2024-01-01",
    ]
    lines = [
        "\t".join(
            rng.choice(
                valid_dates * 8 + invalid_dates if name.startswith("fecha") else texts
            )
            for name in PLAN_FIELDS
        )
        for _ in range(150)
    ]
    lines += [
        None,
        "",
        " ",
        "\t".join(PLAN_FIELDS),
        lines[0] + "\t",
        lines[0].rpartition("\t")[0],
        lines[1],
    ]
    return [
        {
            "dump_line_id": index,
            "file_name": f"mes_{index % 3}.tsv",
            "raw_line": raw_line,
        }
        for index, raw_line in enumerate(lines)
    ]
