"""Tests for full reloads, using an order history small enough to verify by hand."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from millwright.plans.quality.integrity import warehouse_integrity_check
from millwright.plans.reschedules.accounting import (
    REJECTED_RESCHEDULES,
    rejected_reschedules,
    reschedule_load_audit,
)
from millwright.plans.reschedules.history import extract_reschedules
from millwright.plans.reschedules.reasons import impute_fallback_chain, reason_modes
from millwright.plans.reschedules.star import (
    StarReloadReport,
    reload_star,
    reschedule_star_load,
)
from millwright.sources import schemas
from millwright.sources.store import ParquetStore
from tests.support import collect_sorted, write_source
from tests.worked_example import DIMENSION, FACTS, HISTORY, ORDERS, PURCHASES


class FailingDestination(ParquetStore):
    """A destination that fails after writing the first table of every load."""

    def replace(self, contents):
        super().replace(dict(list(contents.items())[:1]))
        raise OSError("the disk is full")


@pytest.fixture
def source(spark, tmp_path):
    return ParquetStore(
        spark,
        write_source(
            tmp_path / "in",
            order_history=HISTORY,
            orden_man=ORDERS,
            purchases=PURCHASES,
        ),
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "out"))


def drop_column(source, table, column):
    pq.write_table(
        pq.read_table(source.location(table)).drop_columns(column),
        source.location(table),
    )


def test_extract_reschedules_skips_first_row_per_order(spark, source):
    extracted_df = extract_reschedules(spark, source).select("sort_pos", "src_id")
    assert collect_sorted(extracted_df) == list(
        enumerate([2, 3, 4, 5, 6, 8, 9, 11, 12], start=1)
    )


def test_reason_modes_count_only_given_reschedule_reasons(spark, source):
    assert collect_sorted(reason_modes(spark, source)) == [
        ("activity", "A", "crew", 1, 2),
        ("activity", "B", "weather", 1, 1),
        ("activity", "C", "parts", 1, 1),
        ("status", "done", "weather", 1, 1),
        ("status", "open", "parts", 2, 3),
    ]


def test_imputation_levels_can_be_reordered(spark, source):
    imputed_df = impute_fallback_chain(
        spark, source, [("estado_actividad",), ("numero_otm",)]
    )
    assert collect_sorted(imputed_df.filter("src_id IN (2, 4, 5)")) == [
        (2, "parts", 0, None),
        (4, "weather", 1, 1),
        (5, "crew", 2, 1),
    ]


def test_reload_star_writes_tables_and_reports_row_counts(source, warehouse):
    report = reload_star(
        source.read(schemas.ORDER_PLANS), source.read(schemas.ORDER_LOOKUP), warehouse
    )
    assert report == StarReloadReport(
        rows_extracted=9, rows_without_reason=1, reasons_loaded=4, facts_loaded=6
    )
    assert collect_sorted(warehouse.read(schemas.REASON_DIMENSION)) == DIMENSION
    assert collect_sorted(warehouse.read(schemas.RESCHEDULE_FACTS)) == FACTS


def test_order_with_two_ids_produces_facts_for_each_id(spark, tmp_path):
    source = write_source(
        tmp_path,
        order_history=HISTORY,
        orden_man=[*ORDERS, {"otm_id": 21, "otm_desc": "M1"}],
    )
    facts = [row[:4] for row in collect_sorted(reschedule_star_load(spark, source))]
    assert facts == FACTS + [(21, *fact[1:]) for fact in FACTS if fact[0] == 20]


def test_load_audit_reconciles_row_counts(spark, source):
    assert dict(collect_sorted(reschedule_load_audit(spark, source))) == {
        **{"source": 17, "other_orders": 4, "first_rows": 4, "extracted": 9},
        **{"given": 5, "from_activity": 1, "from_status": 2, "unresolved": 1},
        **{"orphans": 2, "extra_copies": 0, "reasons": 4, "facts": 6},
    }


def test_rejected_reschedules_are_quarantined_with_their_source_columns(
    spark, source, warehouse
):
    rejected_reschedules(spark, source, warehouse)
    quarantined_df = warehouse.read(REJECTED_RESCHEDULES).select(
        "src_id", "actividad", "motivo_no_cumplimiento", "cause"
    )
    assert collect_sorted(quarantined_df) == [
        (5, "Z", "", "no_reason"),
        (11, "C", "parts", "unknown_order"),
        (12, None, "audit", "unknown_order"),
    ]


def test_missing_column_fails_load_before_writing(spark, source, warehouse, tmp_path):
    drop_column(source, schemas.ORDER_LOOKUP, "otm_desc")
    with pytest.raises(schemas.MissingColumnsError, match="otm_desc"):
        reschedule_star_load(spark, source, warehouse)
    assert not (tmp_path / "out").exists()
