"""Tests for the storage layout, cleanup and retry behavior of staging, batch tables and dump ingestion."""

from __future__ import annotations

import shutil
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millwright.plans.loading.dump_ingest import DumpLandingZone, history_dump_ingest
from millwright.session import with_shuffle_cleanup
from millwright.sources.batch_table import BatchTable
from millwright.sources.dump import read_dump_files
from millwright.sources.schemas import LONG, PLAN_FIELDS, TEXT, Table
from millwright.sources.store import ParquetStore
from millwright.workspace import (
    DisposableFolder,
    new_scratch_folder,
    stage,
    stage_bucketed,
    staging_scope,
)
from tests.support import (
    SimulatedFailure,
    day,
    make_df,
    collect_sorted,
    fail_before_write,
)

COUNTS_TABLE = Table("counts", name=TEXT, n=LONG)

# Synthetic dump lines: one valid, and one with a date that does not exist.
VALID_LINE = "Norte\t\\N\t\tBorrador\t2024-01-01 00:00:00\tM1\t\\N\tuna\\tdos\\\\n\\x"
INVALID_DATE_LINE = VALID_LINE.replace("01-01", "02-30")


def counts(spark, *rows):
    return make_df(spark, "name STRING, n BIGINT", rows)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_scope_removes_only_its_own_files(spark):
    outer_df = stage(spark.range(3))
    with staging_scope(spark):
        files = [Path(urlparse(uri).path) for uri in stage(outer_df).inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert outer_df.count() == 3


def test_disposable_folder_can_be_removed_before_scope_exits(spark):
    with staging_scope(spark):
        folder = DisposableFolder(spark)
        staged_df = stage(stage_bucketed(spark.range(3), "id", 2, folder.path))
        folder.remove()
        assert not Path(urlparse(folder.path).path).exists() and staged_df.count() == 3


@pytest.mark.parametrize(
    "store", [stage, lambda df: stage_bucketed(df, "id", 2)], ids=["plain", "bucketed"]
)
def test_shuffle_cleanup_removes_files_once_result_is_staged(spark, store):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    staged_df = store(
        with_shuffle_cleanup(spark.range(100)).groupBy("id").count().repartition(3)
    )
    deadline = time.time() + 5
    while list_shuffle_files() - initial_files and time.time() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= initial_files and len(staged_df.collect()) == 100

    no_cleanup_df = spark.range(100).repartition(3)
    assert len(no_cleanup_df.collect()) == 100 and list_shuffle_files() - initial_files


def test_clustered_table_finds_updated_row_only_in_its_new_bucket(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        COUNTS_TABLE,
        ["name"],
        batches_per_snapshot=2,
        cluster_by=F.col("n"),
    )
    table.write(0, counts(spark, *[(f"row {n}", n) for n in range(40)], ("open", None)))
    table.write(1, counts(spark, ("row 1", 39)))
    table.write(2, counts(spark))

    def read_matching(keys, before):
        return collect_sorted(
            table.read(
                before, matching=make_df(spark, "n BIGINT", [(n,) for n in keys])
            )
        )

    for before in (2, None):
        assert read_matching([], before) == read_matching([1], before) == []
        assert read_matching([39, None], before) == [
            ("open", None),
            ("row 1", 39),
            ("row 39", 39),
        ]
        assert read_matching(range(10, 30), before) == [
            (f"row {n}", n) for n in range(10, 30)
        ]


def test_clustered_table_finds_rows_written_before_clustering(spark, tmp_path):
    BatchTable(spark, str(tmp_path), COUNTS_TABLE).write(
        0, counts(spark, ("a", 1), ("b", 1))
    )
    table = BatchTable(spark, str(tmp_path), COUNTS_TABLE, cluster_by=F.col("name"))
    table.write(1, counts(spark, ("a", 2)))
    assert collect_sorted(
        table.read(matching=counts(spark, ("a", 0)).select("name"))
    ) == [("a", 1), ("a", 2)]


@pytest.mark.parametrize("batches_per_snapshot", [1, 2, 24])
def test_later_batches_upsert_and_delete_rows(spark, tmp_path, batches_per_snapshot):
    table = BatchTable(
        spark, str(tmp_path), COUNTS_TABLE, ["name"], batches_per_snapshot
    )
    assert collect_sorted(table.read()) == []
    table.write(0, counts(spark, ("a", 1), ("b", 1), (None, 1)))
    table.write(
        5, counts(spark, ("a", 2), ("b", 0), (None, 2)), delete_where=F.col("n") == 0
    )
    table.write(9, counts(spark, ("c", 3)))
    table.write(10, counts(spark, ("b", 4)))

    assert collect_sorted(table.read()) == [(None, 2), ("a", 2), ("b", 4), ("c", 3)]
    assert collect_sorted(table.read(before=5)) == [(None, 1), ("a", 1), ("b", 1)]
    assert collect_sorted(table.read(before=10)) == [(None, 2), ("a", 2), ("c", 3)]
    assert collect_sorted(
        table.read(matching=counts(spark, ("", 1), ("", 3)).select("n"))
    ) == [("c", 3)]


def test_batch_writes_are_idempotent_and_must_be_in_order(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_TABLE, ["name"])
    for batch_id in (1, 1, 3, 1, 3):
        table.accumulate(batch_id, counts(spark, (None, 1), (None, 2)), n=F.sum)
    assert collect_sorted(table.read()) == [(None, 6)]
    with pytest.raises(ValueError, match="cannot take batch 2"):
        table.write(2, counts(spark))


def test_batches_before_second_latest_snapshot_can_be_deleted(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), COUNTS_TABLE, ["name"], batches_per_snapshot=2
    )
    for batch_id in range(5):
        table.accumulate(batch_id, counts(spark, ("a", 1)), n=F.sum)
    for batch_id in (0, 1):
        shutil.rmtree(tmp_path / "counts" / f"batch-{batch_id}")
    for batch_id in range(6):
        table.accumulate(batch_id, counts(spark, ("a", 1)), n=F.sum)
    assert collect_sorted(table.read()) == [("a", 6)]
    assert collect_sorted(table.read(before=4)) == [("a", 4)]


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_TABLE)
    table.write(0, counts(spark, ("half", 1)))
    (tmp_path / "counts" / "batch-0" / "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == []
    table.write(0, counts(spark, ("whole", 1)))
    assert collect_sorted(table.read()) == [("whole", 1)]


def test_dump_files_are_ingested_exactly_once_across_failures_and_reruns(
    spark, tmp_path
):
    dump_folder = tmp_path / "files"
    destination = str(tmp_path / "landing")
    dump_folder.mkdir()
    (dump_folder / "enero.tsv").write_text(
        "\n".join(
            ["\t".join(PLAN_FIELDS), VALID_LINE, VALID_LINE, "", INVALID_DATE_LINE]
        )
    )
    landing = DumpLandingZone(spark, destination)
    with fail_before_write("quarantined_lines"), pytest.raises(SimulatedFailure):
        landing.ingest(read_dump_files(spark, str(dump_folder)))

    (dump_folder / "febrero.tsv").write_text(f"{VALID_LINE}\r\nNorte\r\n")
    for _ in range(2):
        assert (
            history_dump_ingest(
                spark, "unused", destination, text_folder=str(dump_folder)
            ).count()
            == 7
        )

    assert landing.read().select("dump_line_id").distinct().count() == 7
    expected_row = ("Norte", None, "", "Borrador", day(1), "M1", None, "una\tdos\\n\\x")
    assert (
        collect_sorted(landing.rows.read().select(*PLAN_FIELDS)) == [expected_row] * 3
    )
    assert ("enero.tsv", INVALID_DATE_LINE, "bad_timestamp") in collect_sorted(
        landing.quarantine.read().drop("dump_line_id")
    )
    assert collect_sorted(landing.counts.read()) == [
        ("enero.tsv", "bad_timestamp", 1),
        ("enero.tsv", "empty", 1),
        ("enero.tsv", "header", 1),
        ("enero.tsv", "loaded", 2),
        ("febrero.tsv", "field_count", 1),
        ("febrero.tsv", "loaded", 1),
    ]


def test_dump_line_ids_are_unique_across_ingestion_runs(spark, tmp_path):
    (tmp_path / "files").mkdir()
    for month in ("enero", "febrero"):
        (tmp_path / "files" / f"{month}.tsv").write_text(
            f"{VALID_LINE}\n{INVALID_DATE_LINE}\n" * len(month)
        )
        lines = history_dump_ingest(
            spark, "unused", str(tmp_path / "out"), text_folder=str(tmp_path / "files")
        )
    assert lines.count() == lines.select("dump_line_id").distinct().count() == 24


def test_replace_preserves_all_old_tables_if_one_new_table_fails(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    other_table = Table("more", **COUNTS_TABLE.types)
    store.replace(
        {
            COUNTS_TABLE: counts(spark, ("old", 1)),
            other_table: counts(spark, ("old", 1)),
        }
    )
    with pytest.raises(PySparkException, match="broken"):
        store.replace(
            {
                COUNTS_TABLE: counts(spark),
                other_table: counts(spark, ("", 1)).withColumn(
                    "n", F.raise_error("broken")
                ),
            }
        )
    assert (
        collect_sorted(store.read(COUNTS_TABLE))
        == collect_sorted(store.read(other_table))
        == [("old", 1)]
    )
