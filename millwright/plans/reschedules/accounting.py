"""Reconciliation of the history rows that the reschedule load drops or duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.lookup import skew_join
from millwright.plans.reschedules.history import (
    is_maintenance,
    filter_maintenance_rows,
    read_maintenance_rows,
    reschedule_rows,
)
from millwright.plans.reschedules.reasons import (
    ORIGINS,
    RULE_COLUMNS,
    UNRESOLVED,
    fill_reasons,
    build_imputed_reschedules,
    compute_modes,
)
from millwright.plans.reschedules.star import count_ids_per_order
from millwright.sources.schemas import ORDER_HISTORY, ORDER_LOOKUP, TEXT, Table
from millwright.sources.store import Location, open_store, read_table
from millwright.workspace import stage, staging_scope

REJECTED_RESCHEDULES = Table(
    "rejected_reschedules", **ORDER_HISTORY.types, reason=TEXT, cause=TEXT
)

# These columns, together with the row's original reason, determine whether it is rejected.
_REJECTION_RULE_COLUMNS = ("src_id", "numero_otm", "actividad", "estado_actividad")


def reschedule_load_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Return twelve counts that reconcile the history with the fact table and show where rows are dropped.

    The counts satisfy ``source = other_orders + first_rows + extracted``,
    ``extracted = given + from_activity + from_status + unresolved`` and
    ``facts = extracted - unresolved - orphans + extra_copies``.
    """
    history = read_table(spark, source, ORDER_HISTORY)
    reschedules = stage(
        reschedule_rows(filter_maintenance_rows(history)).select(
            "src_id", "numero_otm", *RULE_COLUMNS
        )
    )
    per_order = (
        fill_reasons(reschedules, compute_modes(reschedules))
        .groupBy("numero_otm")
        .agg(
            *[
                F.count_if(F.col("origin") == origin).alias(origin)
                for origin in (*ORIGINS, UNRESOLVED)
            ]
        )
        .withColumn("resolved", F.expr(" + ".join(ORIGINS)))
        .join(
            count_ids_per_order(read_table(spark, source, ORDER_LOOKUP)),
            "numero_otm",
            "left",
        )
    )
    metric_exprs = {
        "extracted": "resolved + unresolved",
        "given": "given",
        "from_activity": "activity",
        "from_status": "status",
        "unresolved": "unresolved",
        "orphans": "IF(n_ids IS NULL, resolved, 0)",
        "extra_copies": "resolved * (n_ids - 1)",
        "facts": "resolved * n_ids",
    }
    totals = per_order.agg(
        *[
            F.zeroifnull(F.sum(F.expr(expr))).alias(name)
            for name, expr in metric_exprs.items()
        ]
    )
    source_counts = history.agg(
        F.struct(F.count("*").alias("rows"), F.count_if(is_maintenance()).alias("kept"))
    ).scalar()
    n_reasons = reschedules.agg(F.count_distinct("reason")).scalar()
    metrics = totals.withColumns(
        {"read": source_counts, "reasons": n_reasons}
    ).selectExpr(
        "read.rows AS source",
        "read.rows - read.kept AS other_orders",
        "read.kept - extracted AS first_rows",
        *metric_exprs,
        "reasons",
    )
    return metrics.unpivot([], metrics.columns, "metric", "n_rows")


def rejected_reschedules(
    spark: SparkSession, source: Location, destination: Location | None = None
) -> DataFrame:
    """Quarantine reschedules that produce no fact row because their reason is unresolved or their order is unknown."""
    history = read_maintenance_rows(spark, source)
    known_orders = count_ids_per_order(read_table(spark, source, ORDER_LOOKUP))
    quarantine = open_store(spark, destination)
    with staging_scope(spark):
        # Rejections are rare, so carry the remaining columns past the scan only for rejected rows.
        rejections = stage(_classify_rejections(history, known_orders))
        full_rows = history.withColumnRenamed("reason", "given")
        rejected_rows = skew_join(
            full_rows,
            rejections,
            [*_REJECTION_RULE_COLUMNS, "given"],
            "inner",
            null_safe=True,
            narrow="rows",
        )
        quarantine.replace({REJECTED_RESCHEDULES: rejected_rows})
    return quarantine.read(REJECTED_RESCHEDULES).select(
        "src_id", "numero_otm", "fecha_inicio", "reason", "cause"
    )


def _classify_rejections(history: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Return the ``reason`` and ``cause`` of rejected rows, deduplicated on the rule columns and ``given`` reason."""
    unknown_orders = stage(
        history.select("numero_otm")
        .distinct()
        .join(known_orders, "numero_otm", "left_anti")
    )
    imputed = build_imputed_reschedules(history, *_REJECTION_RULE_COLUMNS)
    imputed = imputed.withColumn(
        "given", F.when(F.col("origin") == ORIGINS[0], F.col("reason"))
    ).drop("origin")
    resolved = imputed.filter("reason IS NOT NULL")
    unresolved = imputed.filter("reason IS NULL")
    orphans = skew_join(
        resolved,
        unknown_orders,
        "numero_otm",
        "left_semi",
        keys_like=history,
        narrow="rows",
    )
    cause = F.when(F.col("reason").isNull(), "no_reason").otherwise("unknown_order")
    return unresolved.unionByName(orphans).distinct().withColumn("cause", cause)
