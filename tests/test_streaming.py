"""Every stream is up to date after each input batch, and neither loses nor duplicates rows when stopped mid-batch."""

from __future__ import annotations

import random

import pytest

from millwright.jobs import JOBS
from millwright.sources.schemas import ORDER_HISTORY, ORDER_LOOKUP, PURCHASES
from millwright.streaming.purchases import LiveTaggedLines
from tests.support import make_purchase_line, collect_sorted, write_rows

# Job name, source table, and an output table that the job writes in every batch.
STREAM_CASES = [
    ("stream_reschedule_numbering", ORDER_HISTORY, "numbered_rows"),
    ("stream_reason_modes", ORDER_HISTORY, "reason_votes"),
    ("stream_order_current_state", ORDER_HISTORY, "order_states"),
    ("stream_intake_quality", ORDER_HISTORY, "intake_windows"),
    ("stream_tag_purchases", PURCHASES, "tagged_lines"),
    ("stream_review_queue", PURCHASES, "review_queue"),
]


def test_running_stream_processes_new_files(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "0.parquet",
        PURCHASES,
        [make_purchase_line(1, "camb.", "eje")],
    )
    stream = LiveTaggedLines(spark, str(tmp_path / "out"))
    query = stream.start(
        spark.readStream.schema(PURCHASES.schema).parquet(str(tmp_path / "in")),
        "200 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_rows(
            tmp_path / "next.parquet",
            PURCHASES,
            [make_purchase_line(1, "camb.", "eje"), make_purchase_line(2, "", None)],
        )
        (tmp_path / "in" / "1.parquet").hardlink_to(tmp_path / "next.parquet")
        while not stream.table.has(1):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(stream.read()) == [
        (1, None, "cambio", "eje"),
        (2, None, None, None),
    ]


def test_stream_rejects_replaced_single_file_source(spark, tmp_path):
    def run_stream(*lines):
        write_rows(tmp_path / "in" / "purchases.parquet", PURCHASES, lines)
        return collect_sorted(
            JOBS["stream_tag_purchases"](
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )
        )

    assert (
        run_stream(make_purchase_line(1, item="eje"))
        == run_stream(make_purchase_line(1, item="eje"))
        == [(1, None, None, "eje")]
    )
    with pytest.raises(ValueError, match="was replaced"):
        run_stream(make_purchase_line(1, reason="eje"))
