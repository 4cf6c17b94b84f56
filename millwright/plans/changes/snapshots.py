"""Derive a change feed from a full extract without row ids, so that a plain view can feed incremental loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.lookup import skew_join
from millwright.operators.numbering import number_rows
from millwright.operators.sequencing import row_number, with_window_measures
from millwright.operators.skew import find_hot_groups, repartition_evenly
from millwright.plans.changes.merging import (
    DELETE,
    INSERT,
    apply_changes,
    deciding_changes,
)
from millwright.sources.schemas import (
    HISTORY_CHANGES,
    HISTORY_VIEW,
    ORDER_PLANS,
    PLAN_FIELDS,
)
from millwright.sources.store import Location, open_store, read_table
from millwright.workspace import stage, stage_with_ids, staging_scope


def diff_snapshots(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the inserts and deletes that make ``stored`` match ``extract``, with ``number`` starting at 1.

    Rows are compared by exact value, counting duplicates. Excess duplicates are deleted highest id first, and inserts
    get ids above the stored maximum. The result is deterministic regardless of input row order.
    """
    value_columns = list(PLAN_FIELDS)
    extracted = extract.select(*value_columns, F.lit(-1).alias("side"))
    combined = stage_with_ids(
        stored.withColumn("side", F.lit(1)).unionByName(
            extracted, allowMissingColumns=True
        )
    )
    count_diffs = stage(
        _compute_net_counts(combined, value_columns).filter("surplus != 0")
    )
    candidates = stage(
        skew_join(
            combined, count_diffs, value_columns, "inner", null_safe=True, narrow="rows"
        ).filter("side * surplus > 0")
    )
    ranked = with_window_measures(
        candidates, value_columns, [F.bitwise_not("src_id"), "id"], copy=row_number()
    )

    changes = number_rows(
        ranked.filter("copy <= abs(surplus)"),
        "number",
        ["side", *value_columns, "copy"],
    )
    max_src_id = stored.agg(F.max("src_id")).first()[0] or 0
    op = F.when(F.col("side") > 0, DELETE).otherwise(INSERT).alias("op")
    return changes.select(
        "number",
        op,
        F.coalesce("src_id", F.col("number") + max_src_id).alias("src_id"),
        *value_columns,
    )


def _compute_net_counts(df: DataFrame, value_columns: list[str]) -> DataFrame:
    """Sum ``side`` grouped by ``value_columns``.

    Few keys repeat within a file, so map-side aggregation would just hold the whole file in memory, uncompressed.
    Only hot keys are pre-aggregated; the remaining rows are shuffled directly into partitions of bounded size.
    """
    signed_counts = df.select(*value_columns, "side")
    if hot_groups := find_hot_groups(signed_counts, value_columns):
        pre_aggregated = (
            signed_counts.filter(hot_groups.holds_row())
            .groupBy(*value_columns)
            .agg(F.sum("side").alias("side"))
        )
        signed_counts = signed_counts.filter(~hot_groups.holds_row()).unionByName(
            pre_aggregated
        )
    return (
        repartition_evenly(signed_counts, *value_columns, n_rows=df.count())
        .groupBy(*value_columns)
        .agg(F.sum("side").alias("surplus"))
    )


def history_snapshot_changes(
    spark: SparkSession,
    source: Location,
    destination: Location | None = None,
    extract: Location | None = None,
    last_change_id: int = 0,
    received_on: date | None = None,
) -> DataFrame:
    """Compare a new ``extract`` with the history, write the differences as a change feed, and return them.

    Args:
        spark: The Spark session.
        source: Location of the stored history.
        destination: Location where the feed overwrites ``history_changes``, so reruns create no duplicates.
        extract: Location of the new ``order_history``. Defaults to the source history merged with its change feed.
        last_change_id: The highest id among previous changes.
        received_on: The received date to set on the changes. Defaults to today.
    """
    if destination == source:
        raise ValueError("the derived feed would replace the source's own")
    stored = read_table(spark, source, ORDER_PLANS)
    if extract is None:
        new_snapshot = apply_changes(
            stored, deciding_changes(read_table(spark, source, HISTORY_CHANGES))
        )
    else:
        new_snapshot = read_table(spark, extract, HISTORY_VIEW)
    feed_store = open_store(spark, destination)
    with staging_scope(spark):
        metadata_columns = {
            "change_id": F.col("number") + last_change_id,
            "received_at": F.lit(received_on or date.today()),
        }
        feed_store.replace(
            {
                HISTORY_CHANGES: diff_snapshots(stored, new_snapshot).withColumns(
                    metadata_columns
                )
            }
        )
    old_src_id, new_src_id = (
        F.when(F.col("op") == op, F.col("src_id")) for op in (DELETE, INSERT)
    )
    return feed_store.read(HISTORY_CHANGES).select(
        "op",
        old_src_id.alias("old_src_id"),
        new_src_id.alias("new_src_id"),
        *PLAN_FIELDS,
    )
