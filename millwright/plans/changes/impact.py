"""Compute the impact of history changes on the reschedule star schema.

A change affects facts in two ways. It renumbers the reschedules of the row's old and new orders. It also alters
vote counts, which may change a group's mode and require re-imputing rows of otherwise unchanged orders. The
facts of all other orders stay the same and need not be recomputed.

Most rows of an affected order are identical before and after, so both states share one DataFrame. The flags
``in_old`` and ``in_new`` mark which states a row belongs to, and each step processes both in a single pass.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.imputation import (
    GROUP_KEY,
    group_modes,
    select_level,
    tally_votes,
    explode_group_levels,
)
from millwright.operators.key_filter import bloom_might_contain
from millwright.operators.lookup import try_broadcast, skew_join, sparse_lookup_join
from millwright.operators.sequencing import with_window_measures, sum_preceding
from millwright.plans.changes.merging import DELETE, apply_changes, deciding_changes
from millwright.plans.reschedules.history import (
    start_sort_keys,
    is_maintenance,
    filter_maintenance_rows,
    reschedule_rows,
)
from millwright.plans.reschedules.reasons import (
    IMPUTATION_LEVELS,
    RULE_COLUMNS,
    fill_reasons,
    count_reason_votes,
)
from millwright.plans.reschedules.star import (
    FACT_SOURCE_COLUMNS,
    REASON_ID,
    REASON_TEXT,
    build_dimension,
    get_resolved_reschedules,
    with_order_ids,
    with_reason_ids,
)
from millwright.sources.schemas import HISTORY_CHANGES, ORDER_LOOKUP, ORDER_PLANS
from millwright.sources.store import Location, read_table
from millwright.workspace import stage

STATES = ("old", "new")


def get_affected_orders(replaced_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the maintenance orders that contain a changed row before or after the changes."""
    return (
        replaced_rows.select("numero_otm")
        .union(changes.select("numero_otm"))
        .filter(is_maintenance())
        .distinct()
    )


def get_affected_reschedules(
    affected_history: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the old and new reschedules of the affected orders, given their full history before ``changes``.

    The result is backed by staged tables, so it is cheap to read multiple times.
    """
    replaced_ids = changes.select("src_id", F.lit(False).alias("in_new"))
    old_rows = (
        _select_required_columns(affected_history, in_old=True)
        .join(replaced_ids, "src_id", "left")
        .fillna({"in_new": True})
    )
    rows = stage(
        old_rows.unionByName(
            _select_required_columns(
                changes.filter(F.col("op") != DELETE), in_old=False, in_new=True
            )
        )
    )

    sort_keys = {
        f"first_{state}": F.when(F.col(f"in_{state}"), F.struct(*start_sort_keys()))
        for state in STATES
    }
    first_row_ids = rows.groupBy("numero_otm").agg(
        *[
            F.min_by("src_id", sort_key).alias(name)
            for name, sort_key in sort_keys.items()
        ]
    )
    first_row_ids = stage(
        first_row_ids.withColumn(
            "src_id", F.explode(F.array_distinct(F.array(*sort_keys)))
        )
    )
    reschedule_flags = {
        f"in_{state}": F.expr(f"in_{state} AND NOT src_id <=> first_{state}")
        for state in STATES
    }
    flagged = sparse_lookup_join(
        rows, first_row_ids, ["src_id", "numero_otm"]
    ).withColumns(reschedule_flags)
    return flagged.drop(*sort_keys).filter("in_old OR in_new")


def compute_vote_deltas(reschedules: DataFrame) -> DataFrame:
    """Return the net change in vote counts caused by added and removed reschedules."""
    deltas = reschedules.filter("in_old != in_new").withColumn(
        "n", F.expr("IF(in_new, 1, -1)")
    )
    return tally_votes(deltas, "reason", IMPUTATION_LEVELS, "n").filter("votes != 0")


def find_changed_mode_groups(old_modes: DataFrame, new_modes: DataFrame) -> DataFrame:
    """Stage and return the groups whose mode was added, changed or removed."""
    old = old_modes.select(*GROUP_KEY, "mode")
    new = new_modes.select(*GROUP_KEY, F.col("mode").alias("new_mode"))
    return stage(
        old.join(new, list(GROUP_KEY), "full")
        .filter("NOT mode <=> new_mode")
        .select(*GROUP_KEY)
    )


def find_orders_to_reimpute(
    history: DataFrame, affected_orders: DataFrame, changed_groups: DataFrame
) -> DataFrame:
    """Return orders outside ``affected_orders`` with a null reason in a group from :func:`find_changed_mode_groups`."""
    bloom_predicates = [
        bloom_might_contain(
            select_level(changed_groups, IMPUTATION_LEVELS, level), keys
        )
        for level, keys in enumerate(IMPUTATION_LEVELS, start=1)
    ]
    candidates = filter_maintenance_rows(history.filter(reduce(or_, bloom_predicates)))
    null_reason_rows = explode_group_levels(
        candidates.filter("reason IS NULL"), IMPUTATION_LEVELS
    )
    rows_to_reimpute = skew_join(
        null_reason_rows.select("src_id", "numero_otm", *GROUP_KEY),
        changed_groups,
        GROUP_KEY,
        "left_semi",
    )
    return (
        rows_to_reimpute.select("numero_otm")
        .distinct()
        .join(affected_orders, "numero_otm", "left_anti")
    )


def compute_fact_changes(
    reschedules: DataFrame,
    history_to_reimpute: DataFrame,
    old_modes: DataFrame,
    new_modes: DataFrame,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Return ``old`` and ``new`` structs for each order number and ``n_reprogramacion`` whose start or reason changed.

    Args:
        reschedules: Output of :func:`get_affected_reschedules`.
        history_to_reimpute: All rows of the orders returned by :func:`find_orders_to_reimpute`.
        old_modes: The stored or staged modes before the changes.
        new_modes: The stored or staged modes after the changes.
        dimension: Optional reason dimension covering both states, used to return reasons as ids. Ids are fixed-width,
            so Spark can then pair the facts with a hash aggregate and avoid a sort.
    """
    rows = reschedules.unionByName(
        reschedule_rows(
            stage(
                _select_required_columns(history_to_reimpute, in_old=True, in_new=True)
            )
        )
    )
    rows = resolved = stage(_resolve_reasons(rows, old_modes, new_modes))
    if dimension is not None:
        rows = with_reason_ids(resolved, dimension).withColumnRenamed(
            REASON_ID, "reason"
        )
    sequence_numbers = {
        f"n_{state}": sum_preceding(F.col(f"in_{state}").cast("long"), start=1)
        for state in STATES
    }
    numbered = with_window_measures(
        rows, ["numero_otm"], start_sort_keys(), same_rows=resolved, **sequence_numbers
    )

    # Rows with the same sequence number and reason in both states are unchanged. Pair the rest by sequence number.
    facts = numbered.filter("NOT (in_old AND in_new AND n_old = n_new)")
    facts = facts.withColumn("is_new", F.explode(F.lit([False, True]))).filter(
        "IF(is_new, in_new, in_old)"
    )
    agg_exprs = []
    for state, in_state in zip(STATES, (~F.col("is_new"), F.col("is_new"))):
        start, reason = (
            F.max(F.when(in_state, F.col(column)))
            for column in ("fecha_inicio", "reason")
        )
        fact = F.struct(start.alias("fecha_inicio"), reason.alias("reason"))
        agg_exprs.append(F.when(reason.isNotNull(), fact).alias(state))
    paired = facts.groupBy(
        F.expr("IF(is_new, n_new, n_old) AS n_reprogramacion"), "numero_otm"
    ).agg(*agg_exprs)
    return paired.filter("NOT old <=> new")


def reschedule_fact_diff(spark: SparkSession, source: Location) -> DataFrame:
    """Return the facts that a reload would add, remove or change after applying the change feed. Ignores reason ids."""
    history = read_table(spark, source, ORDER_PLANS)
    order_lookup = read_table(spark, source, ORDER_LOOKUP)
    changes = stage(deciding_changes(read_table(spark, source, HISTORY_CHANGES)))
    affected_orders = stage(
        get_affected_orders(
            history.join(changes.select("src_id"), "src_id", "left_semi"), changes
        )
    )
    reschedules = get_affected_reschedules(
        skew_join(history, affected_orders, "numero_otm", "left_semi"), changes
    )

    old_votes = stage(count_reason_votes(filter_maintenance_rows(history)))
    new_votes = old_votes.unionByName(compute_vote_deltas(reschedules)).groupBy(
        *GROUP_KEY, "reason"
    )
    old_modes = stage(group_modes(old_votes, "reason"))
    new_modes = stage(
        group_modes(
            new_votes.agg(F.sum("votes").alias("votes")).filter("votes > 0"), "reason"
        )
    )
    orders_to_reimpute = stage(
        find_orders_to_reimpute(
            history, affected_orders, find_changed_mode_groups(old_modes, new_modes)
        )
    )

    fact_changes = compute_fact_changes(
        reschedules,
        skew_join(history, orders_to_reimpute, "numero_otm", "left_semi"),
        old_modes,
        new_modes,
    )
    return with_order_ids(fact_changes, order_lookup, keys_like=reschedules).selectExpr(
        "otm_id",
        "n_reprogramacion",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        "old.fecha_inicio AS old_start",
        "new.fecha_inicio AS new_start",
        "old.reason AS old_reason",
        "new.reason AS new_reason",
    )


def reason_id_remap(spark: SparkSession, source: Location) -> DataFrame:
    """Map old to new reason ids for a reload after applying the change feed, so dependent tables can be updated."""
    history = read_table(spark, source, ORDER_PLANS)
    merged = stage(
        apply_changes(
            history, deciding_changes(read_table(spark, source, HISTORY_CHANGES))
        )
    )
    old_dimension, new_dimension = (
        build_dimension(get_resolved_reschedules(filter_maintenance_rows(snapshot)))
        for snapshot in (history, merged)
    )
    change_kind = (
        F.when(F.col("old_id").isNull(), "added")
        .when(F.col("new_id").isNull(), "removed")
        .when(F.col("old_id") == F.col("new_id"), "same")
        .otherwise("renumbered")
    )
    return (
        old_dimension.select(REASON_TEXT, F.col(REASON_ID).alias("old_id"))
        .join(
            new_dimension.select(REASON_TEXT, F.col(REASON_ID).alias("new_id")),
            REASON_TEXT,
            "full",
        )
        .withColumn("change_kind", change_kind)
    )


def _resolve_reasons(
    reschedules: DataFrame, old_modes: DataFrame, new_modes: DataFrame
) -> DataFrame:
    """Return reschedules with a recorded or imputed reason, with one row per state if the imputed reason changed."""
    rows = reschedules.filter("reason IS NULL")
    if try_broadcast(new_modes) is None:
        # Without a broadcast, the mode lookup scans these rows multiple times.
        rows = stage(rows)
    null_reason_rows = rows
    for state, modes in zip(STATES, (old_modes, new_modes)):
        imputed = fill_reasons(
            rows.withColumn("reason", F.lit(None).cast("string")),
            modes,
            keys_like=null_reason_rows,
        )
        rows = imputed.select(
            *rows.columns, F.when(F.col(f"in_{state}"), F.col("reason")).alias(state)
        )
    imputed = rows.withColumn("reason", F.expr("explode(array(new, nullif(old, new)))"))
    imputed = imputed.withColumns(
        {f"in_{state}": F.col(state).eqNullSafe(F.col("reason")) for state in STATES}
    )
    columns = [*FACT_SOURCE_COLUMNS, "reason", "in_old", "in_new"]
    return (
        reschedules.select(*columns)
        .union(imputed.select(*columns))
        .filter("reason IS NOT NULL")
    )


def _select_required_columns(history: DataFrame, **flags: bool) -> DataFrame:
    flag_columns = [F.lit(value).alias(name) for name, value in flags.items()]
    return filter_maintenance_rows(history).select(
        *FACT_SOURCE_COLUMNS, *RULE_COLUMNS, *flag_columns
    )
