"""Tests for jobs run with non-default parameters."""

from __future__ import annotations

import pytest

from millwright.plans.purchases.cleaning import expand_abbreviations, standardize_item
from millwright.plans.purchases.retagging import retag_with_extra_terms
from millwright.plans.reports.demand import frequent_item_sets
from millwright.plans.reports.parts import repeat_item_purchases
from tests.support import (
    assert_same_rows,
    day,
    make_purchase_line,
    make_plan_row,
    collect_sorted,
    run_statement,
    write_source,
)


def test_cleaning_accepts_custom_vocabularies(spark, tmp_path):
    source = write_source(
        tmp_path, purchases=[make_purchase_line(1, item="Filt. y gr.")]
    )
    assert collect_sorted(expand_abbreviations(spark, source, {"gr": "grasa"})) == [
        ("Filt. y gr.", "filt y grasa")
    ]
    assert collect_sorted(standardize_item(spark, source, ["grasa"])) == [
        ("Filt. y gr.", None)
    ]


@pytest.mark.parametrize(
    ("session", "source"),
    [("spark", "small_source"), ("splitting_spark", "awkward_source")],
)
def test_vocabularies_over_inline_limit_produce_same_terms(request, session, source):
    source_dir = request.getfixturevalue(source)
    joined_df = retag_with_extra_terms(
        request.getfixturevalue(session), source_dir, max_inline_entries=10
    )
    assert_same_rows(
        joined_df.collect(), run_statement("retag_with_extra_terms", source_dir)[1]
    )


def test_frequent_item_sets_respect_size_and_support_thresholds(spark, tmp_path):
    baskets = (
        ["bomba eje kit"] * 2 + ["bomba eje", "eje kit", "eje kit"] + ["turbo"] * 5
    )
    items = [
        (f"M{order}", item)
        for order, basket in enumerate(baskets)
        for item in basket.split()
    ]
    purchases = [
        make_purchase_line(line_id, item=item, numero_otm=order)
        for line_id, (order, item) in enumerate(items)
    ]
    source = write_source(tmp_path, purchases=purchases)

    def collect_item_sets(**thresholds):
        return [
            row[0]
            for row in collect_sorted(frequent_item_sets(spark, source, **thresholds))
        ]

    assert collect_item_sets(min_orders=2) == [
        "bomba eje",
        "bomba eje kit",
        "bomba kit",
        "eje kit",
    ]
    assert collect_item_sets(min_orders=2, max_size=2) == [
        "bomba eje",
        "bomba kit",
        "eje kit",
    ]
    assert collect_item_sets(min_orders=1, min_support=0.3) == ["bomba eje", "eje kit"]


def test_repeat_purchase_window_includes_last_day(spark, tmp_path):
    source = write_source(
        tmp_path,
        order_history=[
            make_plan_row(order, f"R{order}", 1, codigo_interno="CD-07")
            for order in (1, 8)
        ],
        purchases=[
            make_purchase_line(
                order, item="bomba", numero_otm=f"R{order}", requested_at=day(order)
            )
            for order in (1, 8)
        ],
    )
    assert collect_sorted(repeat_item_purchases(spark, source, within_days=7)) == [
        ("R8", "bomba", "CD-07", day(8), "R1", 7)
    ]
    assert collect_sorted(repeat_item_purchases(spark, source, within_days=6)) == []
