"""Test helpers for building small source directories and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.plain_sql import render_statement
from millwright.sources import releases, schemas
from millwright.sources.batch_table import BatchTable

SOURCE_TABLES = (
    schemas.ORDER_HISTORY,
    schemas.ORDER_LOOKUP,
    schemas.PURCHASES,
    schemas.PURCHASE_REVIEWS,
    schemas.HISTORY_CHANGES,
    schemas.HISTORY_DUMP,
    schemas.EXTRA_TERMS,
    schemas.EXTRA_ABBREVIATIONS,
)


def day(number: int | None) -> datetime | None:
    """Return midnight on the given day, where day 1 is 2024-01-01."""
    return None if number is None else datetime(2023, 12, 31) + timedelta(days=number)


def make_plan_row(
    src_id, order, start, activity=None, status=None, reason=None, **others
) -> dict:
    """Build an order history row that starts on day ``start``."""
    return {
        "src_id": src_id,
        "numero_otm": order,
        "fecha_inicio": day(start),
        "actividad": activity,
        "estado_actividad": status,
        "motivo_no_cumplimiento": reason,
        "recorded_at": day(1),
        **others,
    }


def make_purchase_line(line_id, reason=None, item=None, **others) -> dict:
    """Build a purchase line row."""
    return {
        "line_id": line_id,
        "motivo_compra": reason,
        "item_material_o_servicio": item,
        **others,
    }


def write_rows(path: Path, table: schemas.Table, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to a directory. Omitted tables are written empty."""
    for table in SOURCE_TABLES:
        write_rows(
            source_dir / f"{table.name}.parquet", table, tables.pop(table.name, [])
        )
    assert not tables, f"no such source tables: {sorted(tables)}"
    return str(source_dir)


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_parquet_df(
    spark: SparkSession, path: Path, table: schemas.Table, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame via a Parquet file, which allows local times that don't exist in the session time zone."""
    write_rows(path, table, [dict(zip(table.columns, row)) for row in rows])
    return spark.read.parquet(str(path))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def measure_writes(monkeypatch, measure: Callable[[DataFrame, str], object]) -> list:
    """Return a list that records ``measure(df, path)`` after each Parquet write."""
    original_write = DataFrameWriter.parquet
    measurements = []

    def write_and_measure(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        measurements.append(measure(writer._df, path))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    return measurements


def run_statement(name: str, source: str) -> tuple[list[str], list[tuple]]:
    """Run the named SQL statement against a source directory and return its columns and rows."""
    return run_sql(render_statement(name), source)


def run_sql(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a source directory and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and rounding floats to nine decimal places."""
    actual_counts, expected_counts = (
        Counter(
            tuple(
                round(value + 1e-13, 9) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:5]}\n{len(missing)} lacking: {missing[:5]}"


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def fail_before_write(
    table_name: str, batch_id: int | None = None
) -> AbstractContextManager:
    """Fail a job just before it writes ``batch_id`` (any batch if None) to the named batch table."""
    return _inject_write_failure(table_name, batch_id, lambda *_, **__: None)


def fail_after_write(table_name: str) -> AbstractContextManager:
    """Fail a job just after it writes to the named batch table."""
    return _inject_write_failure(table_name, None, BatchTable.write)


def _inject_write_failure(
    table_name: str, batch_id: int | None, before_failure: Callable
) -> AbstractContextManager:
    original_write = BatchTable.write

    def write_or_fail(batch_table: BatchTable, number: int, *args, **kwargs) -> None:
        if batch_table.table.name == table_name and batch_id in (None, number):
            before_failure(batch_table, number, *args, **kwargs)
            raise SimulatedFailure
        original_write(batch_table, number, *args, **kwargs)

    return patch.object(BatchTable, "write", write_or_fail)


class SimulatedKill(BaseException):
    """Raised to simulate a killed process, bypassing cleanup in ``except Exception`` handlers."""


@contextmanager
def killed_at_write(number: int) -> Iterator[None]:
    """Simulate a process kill just before the block's release write with zero-based index ``number``."""
    write_counter = count()

    def inject_kill(write: Callable) -> Callable:
        def wrapper(target, location: str, *others, **kwargs):
            if (
                re.search(r"/\d{6}-[0-9a-f]{32}/", location)
                and next(write_counter) == number
            ):
                raise SimulatedKill
            return write(target, location, *others, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for owner, name in (
            (DataFrameWriter, "parquet"),
            (DataFrameWriter, "text"),
            (releases, "write_file"),
        ):
            patches.enter_context(
                patch.object(owner, name, inject_kill(getattr(owner, name)))
            )
        with pytest.raises(SimulatedKill):
            yield


def corrupt_data_pages(path: Path) -> None:
    """Zero out a Parquet file's data, leaving the magic bytes and footer intact."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    path.with_name(f".{path.name}.crc").unlink()


def reference_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components that have at least two nodes."""
    components = {}
    for src, dst in edges:
        if src != dst and dst not in components.get(src, ()):
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())
