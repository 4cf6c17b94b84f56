"""Incremental loads match a full reload regardless of batching, failures and reruns."""

from __future__ import annotations

from datetime import date

import pytest

from millwright.plans.changes.impact import reschedule_fact_diff
from millwright.plans.changes.incremental_star import (
    IncrementalStar,
    reschedule_fact_incremental,
)
from millwright.plans.changes.snapshots import history_snapshot_changes
from millwright.plans.changes.stable_ids import (
    purchase_catalog_upsert,
    reason_dimension_upsert,
)
from millwright.sources.schemas import ORDER_HISTORY
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    day,
    make_purchase_line,
    make_plan_row,
    collect_sorted,
    run_statement,
    fail_before_write,
    write_source,
)


def make_change_row(change_id, op, received_day, row):
    return {**row, "change_id": change_id, "op": op, "received_at": day(received_day)}


def assert_matches_full_reload_with_stable_ids(facts, source):
    assert_same_rows(
        [(*row[:3], row[4]) for row in facts],
        run_statement("reloaded_facts", source)[1],
    )
    initial_ids = {
        text: reason_id
        for reason_id, text, _ in run_statement("reason_dimension", source)[1]
    }
    reasons = {row[3:] for row in facts}
    assert (
        len(reasons)
        == len({reason_id for reason_id, _ in reasons})
        == len({text for _, text in reasons})
    )
    for reason_id, text in reasons:
        assert (
            reason_id == initial_ids[text]
            if text in initial_ids
            else reason_id > len(initial_ids)
        )


def test_mode_change_reimputes_unchanged_orders_and_rewrites_only_affected_ones(
    spark, tmp_path
):
    source = write_source(
        tmp_path / "in",
        order_history=[
            *[make_plan_row(order, f"M{order}", 1) for order in range(1, 6)],
            make_plan_row(11, "M1", 2, "A", reason="parts"),
            make_plan_row(12, "M2", 2, "A"),
            make_plan_row(13, "M3", 2, "B", reason="crew"),
            make_plan_row(14, "M4", 2, "C", reason="rain"),
            make_plan_row(15, "M5", 2, "C"),
        ],
        orden_man=[{"otm_id": order, "otm_desc": f"M{order}"} for order in range(1, 6)],
        history_changes=[
            make_change_row(1, "U", 1, make_plan_row(11, "M1", 2, "A", reason="audit")),
            make_change_row(2, "D", 1, {"src_id": 4}),
        ],
    )
    destination = str(tmp_path / "out")
    facts_df = reschedule_fact_incremental(spark, source, destination)
    assert collect_sorted(facts_df) == [
        (1, 1, day(2), 4, "audit"),
        (2, 1, day(2), 4, "audit"),
        (3, 1, day(2), 2, "crew"),
    ]
    rewritten_df = IncrementalStar(spark, destination, facts_df).facts.written_in(1)
    assert collect_sorted(rewritten_df.select("otm_id")) == [(1,), (2,), (4,), (5,)]


def test_moving_first_row_to_start_of_another_order_changes_both_orders(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        order_history=[
            make_plan_row(row_id, f"M{row_id // 10}", row_id, reason="crew")
            for row_id in (11, 12, 21)
        ],
        orden_man=[{"otm_id": order, "otm_desc": f"M{order}"} for order in (1, 2)],
        history_changes=[
            make_change_row(1, "U", 1, make_plan_row(11, "M2", 11, reason="crew"))
        ],
    )
    assert collect_sorted(reschedule_fact_diff(spark, source)) == [
        (1, 1, "removed", day(12), None, "crew", None),
        (2, 1, "added", None, day(21), None, "crew"),
    ]


def test_incremental_star_resumes_after_failures(spark, awkward_source, tmp_path):
    for table_name, batch_id in [
        ("reprogramacion_otm", 0),
        ("reason_modes", 1),
        ("reprogramacion_otm", 2),
    ]:
        with fail_before_write(table_name, batch_id), pytest.raises(SimulatedFailure):
            reschedule_fact_incremental(spark, awkward_source, str(tmp_path))
    facts = collect_sorted(
        reschedule_fact_incremental(spark, awkward_source, str(tmp_path))
    )
    assert_matches_full_reload_with_stable_ids(facts, awkward_source)
    assert (
        collect_sorted(
            reschedule_fact_incremental(spark, awkward_source, str(tmp_path))
        )
        == facts
    )


def test_incremental_star_matches_full_reload_when_groups_are_split(
    splitting_spark, awkward_source
):
    facts = collect_sorted(reschedule_fact_incremental(splitting_spark, awkward_source))
    assert_matches_full_reload_with_stable_ids(facts, awkward_source)


def test_dimension_upsert_is_idempotent(spark, tmp_path):
    history = [
        make_plan_row(1, "M5", 5, reason="first at first"),
        make_plan_row(2, "M5", 6, reason="parts"),
        make_plan_row(3, "M5", 4, reason="never a reschedule", recorded_at=day(400)),
    ]
    source = write_source(tmp_path / "in", order_history=history)
    destination = str(tmp_path / "out")
    with fail_before_write("reschedule_reasons", 1), pytest.raises(SimulatedFailure):
        reason_dimension_upsert(spark, source, destination)
    for _ in range(2):
        dimension_df = reason_dimension_upsert(spark, source, destination)
        assert collect_sorted(dimension_df) == [
            (1, "parts", 2024),
            (2, "first at first", 2025),
        ]


def test_catalog_upsert_is_idempotent(spark, tmp_path):
    purchases = [
        *[make_purchase_line(1, item="turbo", requested_at=day(1))] * 2,
        make_purchase_line(2, item="turbo", requested_at=day(400)),
        make_purchase_line(3, item="eje", requested_at=day(400)),
        make_purchase_line(4, "lavado", "bomba"),
    ]
    source = write_source(tmp_path / "in", purchases=purchases)
    destination = str(tmp_path / "out")
    with fail_before_write("purchase_catalogs", 1), pytest.raises(SimulatedFailure):
        purchase_catalog_upsert(spark, source, destination)
    for _ in range(2):
        assert collect_sorted(purchase_catalog_upsert(spark, source, destination)) == [
            ("item", 1, "turbo", 2024, 2),
            ("item", 2, "eje", 2025, 1),
            ("item", 3, "bomba", None, 1),
            ("motivo_compra", 1, "lavado", None, 1),
        ]


def test_dimension_upsert_ingests_rest_of_partially_loaded_year(spark, tmp_path):
    initial_rows = [
        make_plan_row(1, "M1", 1),
        make_plan_row(2, "M1", 5, reason="parts"),
    ]
    new_rows = [make_plan_row(3, "M1", 2, reason="crew", recorded_at=day(300))]
    new_rows += [make_plan_row(4, "M1", 3, reason="ice", recorded_at=day(400))]
    for i, history in enumerate([initial_rows, initial_rows + new_rows]):
        source = write_source(tmp_path / f"in-{i}", order_history=history)
        dimension_df = reason_dimension_upsert(spark, source, str(tmp_path / "out"))
    assert collect_sorted(dimension_df) == [
        (1, "parts", 2024),
        (2, "crew", 2024),
        (3, "ice", 2025),
    ]


def test_catalog_upsert_ingests_existing_and_new_years_after_undated_lines(
    spark, tmp_path
):
    initial_rows = [
        make_purchase_line(1, item="turbo", requested_at=day(1)),
        make_purchase_line(2, item="kit"),
    ]
    new_rows = [
        make_purchase_line(3, item="turbo", requested_at=day(2)),
        make_purchase_line(4, item="eje", requested_at=day(3)),
    ]
    new_rows += [
        make_purchase_line(5, item="bomba", requested_at=day(400)),
        make_purchase_line(6, item="turbo"),
    ]
    for i, purchases in enumerate([initial_rows, initial_rows + new_rows]):
        source = write_source(tmp_path / f"in-{i}", purchases=purchases)
        catalogs_df = purchase_catalog_upsert(spark, source, str(tmp_path / "out"))
    assert collect_sorted(catalogs_df.drop("catalog_name")) == [
        (1, "turbo", 2024, 3),
        (2, "kit", None, 1),
        (3, "eje", 2024, 1),
        (4, "bomba", 2025, 1),
    ]
