"""A batch that affects a standing order (a hot key) minimizes passes over its rows and still detects every change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millwright.operators.lookup import sparse_lookup_join
from millwright.plans.changes.impact import get_affected_reschedules
from millwright.plans.changes.incremental_star import IncrementalStar
from millwright.session import with_settings
from millwright.sources.schemas import HISTORY_CHANGES, ORDER_LOOKUP, ORDER_PLANS
from millwright.sources.store import ParquetStore
from millwright.workspace import stage
from tests.support import (
    day,
    measure_writes,
    make_plan_row,
    collect_sorted,
    write_source,
)
from tests.test_changes import make_change_row
from tests.test_plan_costs import get_shuffle_metric


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so plans do not change at runtime."""
    return with_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )


def load_initial_star(spark, folder, history, changes):
    """Run the initial load and return the star schema and the change feed."""
    orders = [{"otm_id": order_id, "otm_desc": f"M{order_id}"} for order_id in (1, 2)]
    source_path = write_source(
        folder / "in", order_history=history, orden_man=orders, history_changes=changes
    )
    source = ParquetStore(spark, source_path)
    star = IncrementalStar(spark, str(folder / "out"), source.read(ORDER_LOOKUP))
    star.load(source.read(ORDER_PLANS))
    return star, source.read(HISTORY_CHANGES)


def test_first_rows_are_excluded_without_shuffling_the_whole_order(session):
    text_columns = [
        f"'x' AS {name}"
        for name in ("actividad", "estado_actividad", "motivo_no_cumplimiento")
    ]
    columns = [
        "id AS src_id",
        "'M1' AS numero_otm",
        "TIMESTAMP_NTZ '2024-01-01' AS fecha_inicio",
        *text_columns,
    ]
    history = stage(session.range(20_000).selectExpr(*columns))
    changes = history.filter("src_id = 0").withColumn("op", F.lit("D"))
    reschedules = get_affected_reschedules(history, changes).select(
        "src_id", "in_old", "in_new"
    )
    assert collect_sorted(reschedules) == [
        (row_id, True, row_id > 1) for row_id in range(1, 20_000)
    ]
    assert get_shuffle_metric(reschedules, "Records") < 500


def test_sparse_lookup_join_matches_left_join_with_null_and_duplicate_keys(session):
    df = stage(session.range(5_000).selectExpr("nullif(id DIV 2, 0) AS key", "id"))
    lookup_df = stage(
        session.range(0, 5_000, 100).selectExpr(
            "nullif(id DIV 200 * 150, 0) AS key", "id AS extra"
        )
    )
    assert collect_sorted(sparse_lookup_join(df, lookup_df, ["key"])) == collect_sorted(
        df.join(lookup_df, ["key"], "left")
    )


def test_renumbered_facts_are_paired_without_sort_aggregate(
    spark, tmp_path, monkeypatch
):
    history = [
        make_plan_row(row_id, "M1", row_id, reason="crew") for row_id in range(1, 6)
    ]
    star, change_feed = load_initial_star(
        spark, tmp_path, history, [make_change_row(1, "D", 1, {"src_id": 3})]
    )
    plans = measure_writes(
        monkeypatch, lambda df, _: df._jdf.queryExecution().executedPlan().toString()
    )
    star.apply(change_feed)
    assert collect_sorted(star.facts.written_in(1)) == [
        (1, 2, day(4), 1),
        (1, 3, day(5), 1),
        (1, 4, None, None),
    ]
    (pairing_plan,) = [
        plan for plan in plans if "n_reprogramacion" in plan and "Window" in plan
    ]
    assert "SortAggregate" not in pairing_plan


def test_snapshot_batch_updates_previous_order_of_moved_row(spark, tmp_path):
    history = [
        make_plan_row(row_id, f"M{row_id // 10}", row_id, reason="crew")
        for row_id in (11, 12, 21)
    ]
    star, change_feed = load_initial_star(
        spark,
        tmp_path,
        history,
        [make_change_row(1, "U", 1, make_plan_row(12, "M2", 22, reason="crew"))],
    )
    star.rows.batches_per_snapshot = 1
    star.apply(change_feed)
    assert collect_sorted(star.read()) == [(2, 1, day(22), 1, "crew")]
