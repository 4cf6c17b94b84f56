"""A batch reads only the stored rows it needs, so it succeeds even when all unrelated files are corrupted."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from millwright.sources.schemas import HISTORY_CHANGES, ORDER_LOOKUP, ORDER_PLANS
from millwright.sources.store import ParquetStore
from millwright.streaming.reschedules import LiveReschedules
from tests.support import (
    day,
    make_df,
    make_plan_row,
    collect_sorted,
    corrupt_data_pages,
    write_source,
)

ORDER_NUMBERS = [f"M{100 * order:07}" for order in range(40)]

# Each order has an initial row and a reschedule. Order 8's reason is imputed from the activity it shares with order 7.
HISTORY = [
    *[
        make_plan_row(order, number, 1, reason="planned")
        for order, number in enumerate(ORDER_NUMBERS)
    ],
    *[
        make_plan_row(100 + order, number, 5, f"A{order}", reason="crew")
        for order, number in enumerate(ORDER_NUMBERS)
        if order != 8
    ],
    make_plan_row(108, ORDER_NUMBERS[8], 5, "A7"),
]


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    return session


def corrupt_files_without_values(directory, column, values):
    """Corrupt the files whose ``column`` contains none of ``values``. These must be over 75% of the files."""
    files = list(directory.glob("*.parquet"))
    unrelated_files = [
        path
        for path in files
        if set(values).isdisjoint(pq.read_table(path)[column].to_pylist())
    ]
    assert len(unrelated_files) > 0.75 * len(files)
    for path in unrelated_files:
        corrupt_data_pages(path)


def test_stream_reads_only_the_order_affected_by_a_new_row(session, tmp_path):
    history_df = ParquetStore(
        session, write_source(tmp_path / "in", order_history=HISTORY)
    ).read(ORDER_PLANS)
    stream = LiveReschedules(session, str(tmp_path))
    stream.store(stream.transform(history_df), 0)

    corrupt_files_without_values(
        tmp_path / "live_reschedules" / "numbered_rows" / "batch-0",
        "numero_otm",
        ORDER_NUMBERS[7:8],
    )
    late_df = make_df(
        session,
        "src_id LONG, numero_otm STRING, fecha_inicio TIMESTAMP_NTZ",
        [(200, ORDER_NUMBERS[7], day(3))],
    )
    stream.store(late_df, 1)
    assert collect_sorted(
        stream.table.written_in(1).select("src_id", "reschedule_no")
    ) == [(107, 2), (200, 1)]
