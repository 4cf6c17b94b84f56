"""Tests comparing the skew-aware operators with their built-in Spark equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millwright.operators import sequencing
from millwright.operators.grouping import first_per_group, mode_per_group, top_per_group
from millwright.operators.lookup import skew_join, long_tail_join
from millwright.operators.numbering import build_new_dimension_rows, number_rows
from millwright.operators.projection import with_columns_no_pushdown
from millwright.operators.skew import find_hot_groups
from tests.support import assert_same_rows, day, make_df, collect_sorted


@pytest.fixture(params=["spark", "splitting_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_df(session):
    """Build a DataFrame where about half the rows share one key, a quarter have a null key, and most timestamps tie."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(60)}"]),
            day(rng.choice([None, 1, 1, 1, 1, rng.randrange(50)])),
            row_id,
            rng.choice([None, rng.randrange(-9, 99)]),
        )
        for row_id in rng.sample(range(5000), 1200)
    ]
    return make_df(
        session, "key STRING, moment TIMESTAMP_NTZ, id BIGINT, value BIGINT", rows
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_partition_share(df):
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count("extra"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_groups_detects_only_skewed_keys(spark, splitting_spark):
    df = make_skewed_df(splitting_spark)
    hot_groups = find_hot_groups(df, ["key"])
    assert collect_sorted(
        df.filter(hot_groups.holds_row()).select("key").distinct()
    ) == [(None,), ("hot",)]
    assert not find_hot_groups(make_skewed_df(spark), ["key"])


@pytest.mark.parametrize("by", [["key"], ["key", "moment"]])
def test_window_measures_match_builtin_window_functions(session, by):
    df = make_skewed_df(session)
    value = F.col("value")
    sparse_value = F.when(value > 95, value)
    actual_df = sequencing.with_window_measures(
        df,
        by,
        ["moment", -F.col("id")],
        number=sequencing.row_number(),
        total=sequencing.sum_preceding(value),
        most=sequencing.max_preceding(value),
        least=sequencing.min_preceding(value),
        previous=sequencing.lag(value),
        following=sequencing.lead(value),
        last_rare=sequencing.lag(sparse_value, ignore_nulls=True),
        next_rare=sequencing.lead(sparse_value, ignore_nulls=True),
    )
    window = Window.partitionBy(*by).orderBy("moment", F.desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.min(value).over(preceding_window),
        F.lag(value).over(window),
        F.lead(value).over(window),
        F.last(sparse_value, ignorenulls=True).over(preceding_window),
        F.first(sparse_value, ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_builtin_join(session, how, null_safe):
    df = make_skewed_df(session)
    lookup_df = make_df(
        session,
        "key STRING, extra INT",
        [("hot", 1), ("hot", 2), (None, 3), ("cold 7", 4), ("unused", 5)],
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert_same_rows(
        skew_join(df, lookup_df, "key", how, null_safe=null_safe).collect(),
        expected_df.collect(),
    )


def test_skew_join_matches_builtin_join_with_hot_keys_on_both_sides(session):
    df = make_skewed_df(session).filter("id < 1000")
    keys = ["hot", "cold 7", "unused"] * 60 + ["cold 8", None]
    lookup_df = make_df(
        session,
        "key STRING, extra INT",
        [(key, extra) for extra, key in enumerate(keys)],
    )
    joined_df = skew_join(df, lookup_df, "key", "inner", repeated_keys=True)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key").collect())


def test_long_tail_join_shuffles_only_infrequent_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    df = session.range(100_000).selectExpr(
        "IF(id % 10 < 8, nullif(id % 10, 0), id) AS key", "id"
    )
    lookup_df = session.range(2, 90_000).selectExpr("id AS key", "-id AS extra")
    joined_df = long_tail_join(df, lookup_df, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())


def test_skew_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_skew_join_does_not_broadcast_input_with_underestimated_size(spark):
    exploded_df = spark.range(1000).selectExpr(
        "explode(sequence(id * 1000, id * 1000 + 999)) AS key"
    )
    assert "Broadcast" in get_physical_plan(exploded_df.join(exploded_df, "key"))
    for left_df in (exploded_df, exploded_df.selectExpr("key % 3 AS key")):
        assert "Broadcast" not in get_physical_plan(
            skew_join(left_df, exploded_df, "key", "inner", exploded=True)
        )


def test_hot_group_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    timestamp_expr = (
        "IF(id % 2 = 0, TIMESTAMP_NTZ '2024-01-01 08:00:00.000001', NULL) AS moment"
    )
    df = session.range(1_000_000).selectExpr(
        "IF(id % 10 < 8, 0, id DIV 10) AS key", timestamp_expr, "id"
    )
    lookup_df = session.range(100_000).selectExpr("id AS key", "id AS extra")
    windowed_df = sequencing.with_window_measures(
        df, ["key"], ["moment", "id"], extra=sequencing.lag(F.col("id"))
    )
    assert get_largest_partition_share(windowed_df) < 0.3
    assert get_largest_partition_share(skew_join(df, lookup_df, "key")) < 0.3


@pytest.mark.parametrize("merge_small_ranges", ["true", "false"])
def test_number_rows_matches_unpartitioned_window(spark, merge_small_ranges):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", merge_small_ranges
    )
    df = make_skewed_df(session)
    order_by = ["key", F.desc("moment"), "id"]
    window = Window.orderBy(*order_by)
    expected_df = df.select("*", F.row_number().over(window), F.sum("id").over(window))
    assert_same_rows(
        number_rows(df, "number", order_by, so_far="id").collect(),
        expected_df.collect(),
    )


def test_surrogate_keys_are_contiguous_and_continue_from_existing_keys(session):
    names_df = make_df(
        session, "name STRING", [(f"{number:03}",) for number in reversed(range(200))]
    )
    existing_df = number_rows(names_df.filter("name >= '100'"), "id", ["name"])
    assert collect_sorted(existing_df) == [
        (f"{number}", number - 99) for number in range(100, 200)
    ]
    new_df = build_new_dimension_rows(existing_df, names_df, "name", "id", ["name"])
    assert collect_sorted(new_df) == [
        (f"{number:03}", number + 101) for number in range(100)
    ]


def test_first_per_group_preserves_nulls_in_first_row(spark):
    df = make_df(
        spark,
        "key STRING, place INT, value STRING",
        [("a", 2, "x"), ("a", 1, None), (None, 5, "y")],
    )
    assert collect_sorted(first_per_group(df, ["key"], ["place"], F.count("*"))) == [
        (None, 1, 5, "y"),
        ("a", 2, 1, None),
    ]


def test_mode_per_group_breaks_ties_by_smallest_code_point(spark):
    counts_df = make_df(
        spark,
        "key INT, value STRING, n BIGINT",
        [(1, "\U0001f6a7", 2), (1, "\uff01", 2), (1, "a", 1)],
    )
    assert collect_sorted(mode_per_group(counts_df, ["key"], "value", "n")) == [
        (1, "\uff01", 2, 5)
    ]


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_per_group(make_skewed_df(spark), ["key"], ["id"], 3, "place")
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_no_pushdown_column_is_not_recomputed_by_filter(spark):
    texts_df = spark.range(9).selectExpr("string(id) AS text").distinct()
    filtered_df = with_columns_no_pushdown(texts_df, costly=F.soundex("text")).filter(
        "costly = 'x'"
    )
    assert get_physical_plan(filtered_df).count("soundex") == 1
