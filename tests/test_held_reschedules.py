"""Order lookup updates produce the same facts as a full reload, and exactly the unmatched reschedules are held."""

from __future__ import annotations

import pytest

from millwright.plans.changes.held_reschedules import (
    LateArrivingStar,
    held_reschedule_release,
)
from millwright.sources.schemas import ORDER_LOOKUP, ORDER_PLANS
from millwright.sources.store import ParquetStore
from tests.support import (
    SimulatedFailure,
    day,
    make_df,
    collect_sorted,
    fail_after_write,
    write_source,
)
from tests.worked_example import DIMENSION, FACTS, HISTORY, ORDERS

RESCHEDULES = {
    "M1": [fact[1:] for fact in FACTS if fact[0] == 20],
    "M2": [fact[1:] for fact in FACTS if fact[0] == 10],
    "M9": [(1, day(2), 1), (2, day(3), 4)],
}
INITIAL_ORDER_LOOKUP = [(entry["otm_id"], entry["otm_desc"]) for entry in ORDERS]
# M9 is added with two IDs, M2 is removed, and M1's ID is replaced with M2's former ID.
UPDATED_ORDER_LOOKUP = [(40, "M9"), (41, "M9"), (10, "M1"), (50, None), (51, "m2")]


@pytest.fixture
def star(spark, tmp_path):
    source = ParquetStore(
        spark, write_source(tmp_path / "in", order_history=HISTORY, orden_man=ORDERS)
    )
    star = LateArrivingStar(spark, str(tmp_path / "out"))
    star.load(source.read(ORDER_PLANS), source.read(ORDER_LOOKUP))
    return star


def apply(star, lookup_rows):
    star.apply(make_df(star.spark, ORDER_LOOKUP.schema.toDDL(), lookup_rows))


def build_expected_facts(lookup_rows):
    return sorted(
        (otm_id, reschedule_no, order, start, reason_id, order == "M9")
        for otm_id, order in lookup_rows
        for reschedule_no, start, reason_id in RESCHEDULES.get(order, [])
    )


def assert_star_matches_lookup(star, lookup_rows):
    unmatched_orders = sorted(RESCHEDULES.keys() - {order for _, order in lookup_rows})
    assert collect_sorted(star.read()) == build_expected_facts(lookup_rows)
    assert collect_sorted(star.held.read()) == [
        (order, *row) for order in unmatched_orders for row in RESCHEDULES[order]
    ]


def test_lookup_updates_move_reschedules_between_fact_and_held_tables(star):
    assert_star_matches_lookup(star, INITIAL_ORDER_LOOKUP)
    for lookup_rows in (
        UPDATED_ORDER_LOOKUP,
        UPDATED_ORDER_LOOKUP,
        INITIAL_ORDER_LOOKUP,
    ):
        apply(star, lookup_rows)
        assert_star_matches_lookup(star, lookup_rows)
    assert star.facts.last_batch() == 2
    assert collect_sorted(star.dimension.read()) == DIMENSION


def test_interrupted_lookup_update_is_invisible_until_recovered_before_next_update(
    star,
):
    for table_name in ("lookup_entries", "reprogramacion_otm"):
        with fail_after_write(table_name), pytest.raises(SimulatedFailure):
            apply(star, UPDATED_ORDER_LOOKUP)
        assert_star_matches_lookup(star, INITIAL_ORDER_LOOKUP)
    apply(star, UPDATED_ORDER_LOOKUP[1:])
    assert_star_matches_lookup(star, UPDATED_ORDER_LOOKUP[1:])
    assert collect_sorted(star.facts.written_in(2).select("otm_id").distinct()) == [
        (40,)
    ]


def test_incremental_run_requires_only_updated_lookup(spark, tmp_path):
    destination = str(tmp_path / "out")
    initial_source = write_source(
        tmp_path / "first", order_history=HISTORY, orden_man=ORDERS
    )
    updated_source = write_source(
        tmp_path / "later", orden_man=[*ORDERS, {"otm_id": 40, "otm_desc": "M9"}]
    )
    assert collect_sorted(
        held_reschedule_release(spark, initial_source, destination)
    ) == build_expected_facts(INITIAL_ORDER_LOOKUP)
    assert collect_sorted(
        held_reschedule_release(spark, updated_source, destination)
    ) == build_expected_facts([*INITIAL_ORDER_LOOKUP, (40, "M9")])
    assert (
        collect_sorted(
            held_reschedule_release(spark, updated_source, destination, reload=True)
        )
        == []
    )
