"""Tests that the reschedule load avoids unnecessary sorts and shuffles."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from millwright.operators.grouping import earliest_id
from millwright.operators.imputation import fill_missing, select_level
from millwright.operators.key_filter import bloom_might_contain
from millwright.operators.lookup import skew_join
from millwright.plans.reschedules.history import (
    first_rows,
    read_maintenance_rows,
    reschedule_rows,
)
from millwright.plans.reschedules.reasons import IMPUTATION_LEVELS, compute_modes
from millwright.plans.reschedules.star import with_order_ids
from millwright.session import with_settings
from millwright.sources.schemas import LONG, TIMESTAMP_NTZ, Table
from millwright.workspace import stage
from tests.support import collect_sorted, make_parquet_df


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


def iter_plan_nodes(df):
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]


def get_shuffle_metric(df, unit):
    """Return the total shuffle ``Records`` or ``Bytes`` written when ``df`` was collected."""
    exchanges = [node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange"]
    return sum(
        node.metrics().apply(f"shuffle{unit}Written").value() for node in exchanges
    )


def test_filter_reschedules_drops_first_rows_without_sort_aggregate(
    session, small_source
):
    history_df = read_maintenance_rows(session, small_source)
    reschedules_df = reschedule_rows(history_df).select("src_id")
    assert collect_sorted(reschedules_df) == collect_sorted(
        history_df.select("src_id").subtract(first_rows(history_df).select("src_id"))
    )
    assert {
        node.nodeName()
        for node in iter_plan_nodes(reschedules_df)
        if "Aggregate" in node.nodeName()
    } == {"HashAggregate"}


def test_packed_sort_key_orders_boundary_timestamps_and_ids(splitting_spark, tmp_path):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(1970, 1, 1),
        datetime.max,
        None,
    ]
    # The second timestamp falls in a DST gap in the session time zone.
    timestamps[3:3] = [
        datetime(2024, 9, 7, 23, 59),
        datetime(2024, 9, 8, 0, 30),
        datetime(2024, 9, 8, 1, 15),
    ]
    pairs = list(combinations(product(timestamps, [-(2**63), -1, 0, 2**63 - 1]), 2))
    rows = [(group, *member) for group, pair in enumerate(pairs) for member in pair]
    table = Table("members", pair=LONG, moment=TIMESTAMP_NTZ, id=LONG)
    groups = make_parquet_df(
        splitting_spark, tmp_path / table.name, table, rows
    ).groupBy("pair")
    assert collect_sorted(groups.agg(earliest_id("moment", "id"))) == [
        (group, pair[0][1]) for group, pair in enumerate(pairs)
    ]


def test_batch_join_shuffles_only_matching_lookup_rows(session):
    orders_df = stage(
        session.range(100_000).selectExpr(
            "id AS otm_id", "concat('M', id DIV 2) AS otm_desc"
        )
    )
    batch_df = stage(
        session.range(0, 60_000, 300).selectExpr("concat('M', id) AS numero_otm")
    )
    prefiltered_df = with_order_ids(batch_df, orders_df, few_orders=True)
    baseline_df = with_order_ids(batch_df, orders_df)
    expected = collect_sorted(baseline_df)
    assert collect_sorted(prefiltered_df) == expected and len(expected) == 2 * 167
    assert (
        get_shuffle_metric(prefiltered_df, "Records") < 2_000
        and get_shuffle_metric(baseline_df, "Records") > 100_000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id", "IF(id = 0, NULL, string(id)) AS name")
    candidate_ids = {
        row.id
        for row in df.filter(
            bloom_might_contain(df.filter("id % 10 = 0"), ["id", "name"])
        ).collect()
    }
    assert candidate_ids >= set(range(0, 50_000, 10)) and len(candidate_ids) < 5_500
    assert df.filter(bloom_might_contain(df.limit(0), ["id"])).isEmpty()
    with pytest.raises(ValueError, match="rows that match nothing"):
        skew_join(df, df, "id", "left", narrow="rows")


def test_each_imputation_level_joins_only_rows_with_null_reason(session, medium_source):
    history_df = read_maintenance_rows(session, medium_source)
    reschedules_df = stage(
        reschedule_rows(history_df).select(
            "src_id", "actividad", "estado_actividad", "reason"
        )
    )
    modes_df = compute_modes(reschedules_df)
    baseline_df = reschedules_df
    for level, keys in enumerate(IMPUTATION_LEVELS, start=1):
        joined_df = baseline_df.join(
            select_level(modes_df, IMPUTATION_LEVELS, level, "mode"), list(keys), "left"
        )
        baseline_df = joined_df.withColumn("reason", F.coalesce("reason", "mode")).drop(
            "mode"
        )
    baseline_df = baseline_df.select("src_id", "reason")
    imputed_df = fill_missing(
        reschedules_df, "reason", IMPUTATION_LEVELS, modes_df
    ).select("src_id", "reason")
    assert collect_sorted(imputed_df) == collect_sorted(baseline_df)

    first_level_df = fill_missing(
        reschedules_df, "reason", IMPUTATION_LEVELS[:1], modes_df
    )
    n_missing = sum(row.reason is None for row in first_level_df.collect())
    assert (
        get_shuffle_metric(first_level_df, "Records")
        <= reschedules_df.filter("reason IS NULL").count() + modes_df.count()
    )
    assert get_shuffle_metric(imputed_df, "Records") <= n_missing + modes_df.count()
    assert get_shuffle_metric(first_level_df, "Bytes") + get_shuffle_metric(
        imputed_df, "Bytes"
    ) < 0.5 * get_shuffle_metric(baseline_df, "Bytes")
