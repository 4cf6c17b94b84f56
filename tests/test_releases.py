"""A reload writes each table once, and readers see consistent dimension and fact tables wherever it fails."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from millwright.plans.reschedules.star import reload_star
from millwright.sources.footers import count_from_footers
from millwright.sources.releases import ReleaseStore
from millwright.sources.schemas import (
    ITEM_CATALOG,
    ORDER_LOOKUP,
    ORDER_PLANS,
    REASON_DIMENSION,
    RESCHEDULE_FACTS,
)
from millwright.sources.store import ParquetStore
from tests.support import (
    make_df,
    killed_at_write,
    collect_sorted,
    corrupt_data_pages,
    write_source,
)
from tests.worked_example import DIMENSION, FACTS, HISTORY, ORDERS

STAR_TABLES = (REASON_DIMENSION, RESCHEDULE_FACTS)
OLD_STAR_ROWS = [[(7, "old")], [(30, 1, None, 7)]]
NEW_STAR_ROWS = [DIMENSION, FACTS]


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "out"))


def build_star_dataframes(spark, star_rows):
    return {
        table: make_df(spark, table.schema.toDDL(), rows)
        for table, rows in zip(STAR_TABLES, star_rows)
    }


def read_published_star(warehouse):
    """Read the star schema through a new store, as another process would."""
    return [
        collect_sorted(df)
        for df in ParquetStore(warehouse.spark, warehouse.path).read_together(
            *STAR_TABLES
        )
    ]


@pytest.mark.parametrize("write", [0, 1, 2], ids=["dimension", "facts", "marker"])
def test_reload_killed_at_any_write_preserves_old_tables(spark, warehouse, write):
    warehouse.replace(build_star_dataframes(spark, OLD_STAR_ROWS))
    with killed_at_write(write):
        warehouse.replace(build_star_dataframes(spark, NEW_STAR_ROWS))
    assert read_published_star(warehouse) == OLD_STAR_ROWS
    assert warehouse.replace(build_star_dataframes(spark, NEW_STAR_ROWS)) == {
        REASON_DIMENSION: 4,
        RESCHEDULE_FACTS: 6,
    }
    assert read_published_star(warehouse) == NEW_STAR_ROWS


def test_reload_writes_each_table_once(spark, warehouse, tmp_path, monkeypatch):
    source = ParquetStore(
        spark, write_source(tmp_path / "in", order_history=HISTORY, orden_man=ORDERS)
    )
    original_write = DataFrameWriter.parquet
    written_columns = []

    def record_write(writer, folder):
        written_columns.append(writer._df.columns)
        original_write(writer, folder)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    reload_star(source.read(ORDER_PLANS), source.read(ORDER_LOOKUP), warehouse)
    assert [written_columns.count(table.columns) for table in STAR_TABLES] == [1, 1]
    assert read_published_star(warehouse) == NEW_STAR_ROWS


def test_reader_keeps_consistent_snapshot_across_reload(spark, warehouse):
    warehouse.replace(build_star_dataframes(spark, OLD_STAR_ROWS))
    snapshot_dfs = warehouse.read_together(*STAR_TABLES)
    warehouse.replace(build_star_dataframes(spark, NEW_STAR_ROWS))
    assert [
        collect_sorted(df) for df in snapshot_dfs
    ] == OLD_STAR_ROWS and read_published_star(warehouse) == NEW_STAR_ROWS


def test_table_can_be_replaced_with_data_derived_from_itself(spark, warehouse):
    warehouse.replace(build_star_dataframes(spark, NEW_STAR_ROWS))
    warehouse.replace(
        {RESCHEDULE_FACTS: warehouse.read(RESCHEDULE_FACTS).filter("otm_id = 10")}
    )
    assert read_published_star(warehouse) == [DIMENSION, FACTS[:2]]


def test_release_is_superseded_only_when_none_of_its_tables_is_current(
    spark, warehouse
):
    warehouse.replace(
        build_star_dataframes(spark, OLD_STAR_ROWS)
        | {ITEM_CATALOG: make_df(spark, ITEM_CATALOG.schema.toDDL(), [])}
    )
    for star_rows in (OLD_STAR_ROWS, NEW_STAR_ROWS):
        warehouse.replace(build_star_dataframes(spark, star_rows))
    assert list(warehouse.released_tables().values()) == [
        [table.name for table in STAR_TABLES],
        [],
        ["item"],
    ]


def test_concurrent_writers_publish_atomically_and_failed_release_is_removed(
    spark, tmp_path
):
    releases = ReleaseStore(spark, str(tmp_path))
    with releases.next() as first, releases.next() as second:
        assert first.folder != second.folder and releases.published() == []
    with pytest.raises(OSError), releases.next() as failed:
        spark.range(1).write.parquet(f"{failed.folder}/rows")
        raise OSError("the disk is full")
    assert sorted(releases.published()) == sorted([first, second])
    assert (first.number, second.number, failed.number) == (1, 1, 2) and not Path(
        failed.folder
    ).exists()


def test_counts_read_only_parquet_footers(spark, tmp_path):
    df = spark.range(0, 1000, numPartitions=3).selectExpr(
        "id", "IF(id % 4 = 0, true, NULL) AS marked"
    )
    df.write.parquet(str(tmp_path / "rows"))
    df.limit(0).write.parquet(str(tmp_path / "none"))
    for path in (tmp_path / "rows").glob("*.parquet"):
        corrupt_data_pages(path)
    assert count_from_footers(spark, str(tmp_path / "rows"), df.schema, "marked") == (
        1000,
        250,
    )
    assert count_from_footers(spark, str(tmp_path / "none"), df.schema, "marked") == (
        0,
        0,
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.parquet(str(tmp_path / "rows")).filter("marked").count()
