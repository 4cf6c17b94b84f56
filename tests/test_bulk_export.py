"""Bulk load files contain exactly the tables' rows, and each export atomically replaces the previous one."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from millwright.plans.loading.bulk_export import warehouse_bulk_export
from millwright.sources.bulk_files import BulkExport
from millwright.sources.schemas import (
    LONG,
    TIMESTAMP_NTZ,
    REASON_DIMENSION,
    RESCHEDULE_FACTS,
    TEXT,
    Table,
)
from tests.support import (
    make_df,
    killed_at_write,
    collect_sorted,
    make_parquet_df,
    write_source,
)
from tests.worked_example import DIMENSION, FACTS, HISTORY, ORDERS, PURCHASES

NOTES = Table("notes", note_id=LONG, noted_at=TIMESTAMP_NTZ, note=TEXT)
LINES = {
    (None, None, None): "\\N\t\\N\t\\N",
    (-(2**63), datetime(1, 1, 1), ""): "-9223372036854775808\t0001-01-01 00:00:00\t",
    (
        1,
        datetime(2024, 9, 8, 0, 30, 0, 120000),
        "\\N",
    ): "1\t2024-09-08 00:30:00.120000\t\\\\N",
    (
        2,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        "\t\\t\r\n\\",
    ): "2\t1969-12-31 23:59:59.000001\t\\t\\\\t\\r\\n\\\\",
    (
        3,
        None,
        ' "ñ" \x0b\x85\u2028\U0001f527 ',
    ): '3\t\\N\t "ñ" \x0b\x85\u2028\U0001f527 ',
}


def make_notes_tables(spark, rows):
    return {NOTES: make_df(spark, NOTES.schema.toDDL(), rows)}


def test_export_writes_expected_bytes_and_round_trips(splitting_spark, tmp_path):
    export = BulkExport(splitting_spark, str(tmp_path))
    assert export.replace(
        {NOTES: make_parquet_df(splitting_spark, tmp_path / "given", NOTES, LINES)}
    ) == {NOTES: 5}
    content = b"".join(
        path.read_bytes() for path in Path(export.location(), "notes").glob("part-*")
    )
    assert sorted(content.decode().split("\n")) == sorted([*LINES.values(), ""])
    assert collect_sorted(export.read(NOTES)) == list(LINES)


@pytest.mark.parametrize("write", [0, 1], ids=["lines", "marker"])
def test_interrupted_export_keeps_previous_data_and_rerun_replaces_it(
    spark, tmp_path, write
):
    export = BulkExport(spark, str(tmp_path))
    old_rows = [(1, None, "old")]
    new_rows = [(2, None, "new")]
    with pytest.raises(FileNotFoundError):
        export.location()
    export.replace(make_notes_tables(spark, old_rows))
    with killed_at_write(write):
        export.replace(make_notes_tables(spark, new_rows))
    assert collect_sorted(export.read(NOTES)) == old_rows
    export.replace(make_notes_tables(spark, new_rows))
    assert collect_sorted(export.read(NOTES)) == new_rows


def test_manifest_and_load_script_list_every_warehouse_file(spark, tmp_path):
    source = write_source(
        tmp_path / "in", order_history=HISTORY, orden_man=ORDERS, purchases=PURCHASES
    )
    lines_df = warehouse_bulk_export(
        spark, source, str(tmp_path / "out"), lines_per_file=3
    )
    assert ("reprogramacion_otm", 20, 4, "20\t4\t\\N\t3") in collect_sorted(lines_df)
    export = BulkExport(spark, str(tmp_path / "out"))
    assert [
        collect_sorted(df)
        for df in export.read_together(REASON_DIMENSION, RESCHEDULE_FACTS)
    ] == [DIMENSION, FACTS]

    export_dir = Path(export.location())
    manifest = json.loads((export_dir / "manifest.json").read_text())
    script = (export_dir / "load.sql").read_text().split("\n")
    expected_counts = {
        "motivo_reprogramacion": 4,
        "reprogramacion_otm": 6,
        "motivo_compra": 2,
        "item": 2,
    }
    assert [(name, entry["lines"]) for name, entry in manifest.items()] == list(
        expected_counts.items()
    )
    for entry in manifest.values():
        line_counts = [
            (export_dir / name).read_bytes().count(b"\n") for name in entry["files"]
        ]
        assert sum(line_counts) == entry["lines"] and max(line_counts) <= 3
    assert [command for command in script if command.startswith("\\copy")] == [
        f"\\copy {table} ({', '.join(entry['columns'])}) FROM '{name}'"
        for table, entry in manifest.items()
        for name in entry["files"]
    ]
    assert (
        script[2:4]
        == ["BEGIN;", f"TRUNCATE {', '.join(expected_counts)} RESTART IDENTITY;"]
        and script[-2] == "COMMIT;"
    )
