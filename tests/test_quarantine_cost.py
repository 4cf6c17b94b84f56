"""Tests that the quarantine job shuffles full rows only when they are rejected. The site names are synthetic."""

from __future__ import annotations

import random

import pytest

from millwright.plans.reschedules.accounting import rejected_reschedules
from millwright.session import with_settings
from tests.support import measure_writes, make_plan_row, collect_sorted, write_source
from tests.test_plan_costs import get_shuffle_metric


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so plans do not change at runtime."""
    return with_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )


def test_payload_columns_of_accepted_rows_are_not_shuffled(
    session, tmp_path, monkeypatch
):
    rng = random.Random(1)
    sites = [rng.randbytes(500).hex() for _ in range(2000)]
    history = [
        make_plan_row(n, f"M{n // 10}", n % 10, reason="crew", nombre_faena=site)
        for n, site in enumerate(sites)
    ]
    orders = [
        {"otm_id": order_id, "otm_desc": f"M{order_id}"} for order_id in range(1, 200)
    ]
    source = write_source(tmp_path, order_history=history, orden_man=orders)

    def measure_shuffle_bytes(df, _folder):
        df.collect()
        return get_shuffle_metric(df, "Bytes")

    shuffle_bytes = measure_writes(monkeypatch, measure_shuffle_bytes)
    rejected_df = rejected_reschedules(session, source)
    assert collect_sorted(rejected_df.select("src_id", "cause")) == [
        (src_id, "unknown_order") for src_id in range(1, 10)
    ]
    assert sum(shuffle_bytes) < 0.25 * sum(map(len, sites))


def test_rows_with_duplicate_ids_are_each_validated_once(session, tmp_path):
    history = [
        make_plan_row(1, "M1", 1),
        make_plan_row(2, "M1", 2),
        make_plan_row(2, "M1", 2),
        make_plan_row(2, "M1", 3, reason="crew"),
    ]
    source = write_source(
        tmp_path, order_history=history, orden_man=[{"otm_id": 1, "otm_desc": "M1"}]
    )
    assert (
        collect_sorted(rejected_reschedules(session, source).drop("fecha_inicio"))
        == [(2, "M1", None, "no_reason")] * 2
    )
