"""Test text expressions against hand-computed results. The malformed inputs are synthetic."""

from __future__ import annotations

import random
import sys

import pytest
from pyspark.sql import functions as F

from millwright.functions.normalization import normalize
from millwright.functions.terms import (
    normalize_and_expand,
    find_first_phrase,
    standardize,
)
from millwright.functions.text import (
    SPACE,
    WHITE_SPACE,
    blank_to_null,
    character_ngrams,
)
from millwright.functions.vocabulary import ABBREVIATIONS, ITEM_TERMS, REASON_TERMS
from millwright.plans.purchases.cleaning import normalize_purchase_text
from tests.support import (
    assert_same_rows,
    make_df,
    make_purchase_line,
    run_statement,
    write_source,
)

# Raw text, normalized text, reason term, item term.
CASES = [
    (None, None, None, None),
    ("", None, None, None),
    ("   ", None, None, None),
    ("1234567A", None, None, None),
    ("12345a", "12345a", None, None),
    ("123456.", "123456", None, None),
    ("5000km", None, None, None),
    ("5000 km", None, None, None),
    ("500 hrs", "hrs", None, None),
    ("N/A", None, None, None),
    ("MTTO. 500 HRS", "mtto 500 hrs", "mantenimiento", None),
    ("Reparación de VÁLVULA", "reparacion de valvula", "reparacion", "valvula"),
    (
        "2 Camb. filt. aceite CA-12 M1234567 12/03/2024",
        "camb filt aceite",
        "cambio",
        "filtro",
    ),
    ("- Piñón", "pinon", None, "pinon"),
    ("3 - 4 pernos", "4 pernos", None, None),
    ("CA-12 - bomba", "- bomba", None, "bomba"),
    ("CA-12 -bomba", "-bomba", None, None),
    ("ca-12-03-2024 eje", "ca- eje", None, "eje"),
    ("cambio-filtro", "cambio-filtro", None, None),
    ("cambio/filtro", "cambio filtro", "cambio", "filtro"),
    ("cambio_filtro", "cambio_filtro", None, None),
    ("filtros", "filtros", None, None),
    (
        "servicio de cambio motor y bomba",
        "servicio de cambio motor y bomba",
        "servicio",
        "motor",
    ),
    ("sin cambio", "sin cambio", "cambio", None),
    ("2024-03-12 lavado", "2024-03-12 lavado", "lavado", None),
    ("lavado\r\ncabina", "lavado cabina", "lavado", "cabina"),
    ("desagüe bomba", "desagüe bomba", None, "bomba"),
    ("va\u0301lvula", "va lvula", None, None),
    ("2\xa0kit", "kit", None, "kit"),
    ("sello 5m²", "sello 5m²", None, "sello"),
    ("\u0661\u0662\u0663\u0664\u0665\u0666", None, None, None),
    ("ñca-12 eje", "nca-12 eje", None, "eje"),
    ("\U0001d41aca-12 \U0001f527ca-12 eje", "\U0001d41aca-12 eje", None, "eje"),
    (" " * 30_000 + "x" + " " * 30_000 + "turbo", "x turbo", None, "turbo"),
]


def evaluate_expression(spark, expression, *texts):
    return [
        value
        for (value,) in make_df(spark, "text STRING", [(text,) for text in texts])
        .select(expression)
        .collect()
    ]


@pytest.fixture(scope="module")
def cleaned(spark):
    result_struct = F.struct(
        "text",
        normalize("text"),
        standardize("text", REASON_TERMS),
        standardize("text", ITEM_TERMS),
    )
    return {
        row[0]: tuple(row)
        for row in evaluate_expression(
            spark, result_struct, *[case[0] for case in CASES]
        )
    }


@pytest.mark.parametrize("case", CASES, ids=lambda case: ascii(case[0])[:30])
def test_normalizes_text_and_extracts_terms(cleaned, case):
    assert cleaned[case[0]] == case


def test_normalization_matches_reference_sql_on_random_text(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        *"1122--//  akmrÑé_.²\t\n\x85\u0301\u0663\U0001d7d9\U0001d41a",
        "12",
        "24",
        "ca-",
        "1234567",
        "1/2/",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(50_000)
    ]
    source = write_source(
        tmp_path,
        purchases=[
            make_purchase_line(line_id, text) for line_id, text in enumerate(texts)
        ],
    )
    _, expected = run_statement("normalize_purchase_text", source)
    assert_same_rows(normalize_purchase_text(spark, source).collect(), expected)


def test_default_vocabularies_are_complete_and_disjoint():
    assert (len(ABBREVIATIONS), len(set(REASON_TERMS)), len(set(ITEM_TERMS))) == (
        15,
        24,
        102,
    )
    assert not set(REASON_TERMS) & set(ITEM_TERMS)


def test_whitespace_characters_and_regex_match_python_isspace(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    [matched] = evaluate_expression(
        spark, F.regexp_extract_all("text", F.lit(SPACE), 0), "".join(characters)
    )
    assert (
        matched
        == list(WHITE_SPACE)
        == [character for character in characters if character.isspace()]
    )


def test_blank_to_null_trims_only_leading_and_trailing_whitespace(spark):
    texts = [None, "", " \t\xa0", "a", "\x1fSí  no\u2003", "á", "\u200b"]
    assert evaluate_expression(spark, blank_to_null("text"), *texts) == [
        None,
        None,
        None,
        "a",
        "Sí  no",
        "á",
        "\u200b",
    ]


def test_only_whole_tokens_are_expanded_and_only_once(spark):
    assert evaluate_expression(
        spark, normalize_and_expand("text"), "MTTO. 500 HRS", "camb-filt", "ok"
    ) == [
        "mantenimiento 500 horas",
        "camb-filt",
        None,
    ]
    assert evaluate_expression(
        spark,
        normalize_and_expand("text", {"goma": "neum", "neum": "neumatico"}),
        "goma neum",
    ) == ["neum neumatico"]


def test_standardize_accepts_custom_vocabulary_and_abbreviations(spark):
    term = standardize(
        "text",
        ["filtrante", "oil", "eje", "ok"],
        {"ef": "elemento filtrante", "oil": "aceite"},
    )
    assert evaluate_expression(
        spark, term, "un EF eje", "oil eje", "ok eje", "filtro"
    ) == ["filtrante", "eje", None, None]


def test_empty_vocabulary_matches_nothing(spark):
    assert evaluate_expression(
        spark, standardize("text", [], {}), "filtro de aire"
    ) == [None]


def test_find_first_phrase_returns_leftmost_longest_match(spark):
    phrase = find_first_phrase("text", ["filtro", "filtro de aire", "aire", "o.ring"])
    texts = ["un filtro de aire", "filtro de aires", "aire filtro de aire", "o-ring"]
    assert evaluate_expression(spark, phrase, *texts) == [
        "filtro de aire",
        "filtro",
        "aire",
        None,
    ]


def test_character_ngrams_count_code_points(spark):
    assert evaluate_expression(
        spark, character_ngrams("text", 3), "aaaa b", "ab", "\U0001d41a\U0001d41bcd"
    ) == [
        ["aaa", "aa ", "a b"],
        [],
        ["\U0001d41a\U0001d41bc", "\U0001d41bcd"],
    ]
