"""Comparing an extract with the stored history keeps each aggregation task within the row limit."""

from __future__ import annotations

from millwright.operators.skew import MIN_CHUNK_ROWS_SETTING
from millwright.plans.changes.snapshots import history_snapshot_changes
from millwright.session import with_settings
from millwright.sources.schemas import PLAN_FIELDS
from tests.support import measure_writes, make_plan_row, collect_sorted, write_source
from tests.test_plan_costs import iter_plan_nodes

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "2",
    "spark.millwright.taskRows": "500",
    MIN_CHUNK_ROWS_SETTING: "100",
}


def contents_per_task(written, _folder):
    written.collect()
    return [
        node.metrics().apply("numOutputRows").value()
        / node.inputRDDs().head().getNumPartitions()
        for node in iter_plan_nodes(written)
        if node.nodeName() == "HashAggregate"
        and node.groupingExpressions().size() == len(PLAN_FIELDS)
    ]


def test_snapshot_aggregation_respects_task_row_limit(spark, tmp_path, monkeypatch):
    unique_rows = [make_plan_row(src_id, f"M{src_id}", 1) for src_id in range(5000)]
    duplicate_rows = [make_plan_row(src_id, "M1", 2) for src_id in range(5000, 7000)]
    source = write_source(
        tmp_path / "stored", order_history=unique_rows + duplicate_rows
    )
    extract = write_source(
        tmp_path / "fresh",
        order_history=[
            *unique_rows[1:],
            *duplicate_rows[2:],
            make_plan_row(0, None, None),
        ],
    )
    task_sizes_by_write = measure_writes(monkeypatch, contents_per_task)
    changes = history_snapshot_changes(
        with_settings(spark, SPARK_CONF), source, extract=extract
    )
    assert collect_sorted(changes.select("op", "old_src_id")) == [
        ("D", 0),
        ("D", 6998),
        ("D", 6999),
        ("I", None),
    ]
    assert (
        0
        < max(size for task_sizes in task_sizes_by_write for size in task_sizes)
        <= 500
    )
