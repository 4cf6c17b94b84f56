"""Map free-text activities to a canonical activity by prefix match, so that variants share its most frequent reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.normalization import lowercase_and_strip
from millwright.operators.lookup import skew_join, long_tail_join
from millwright.plans.reschedules.history import read_maintenance_rows, reschedule_rows
from millwright.plans.reschedules.reasons import (
    RULE_COLUMNS,
    fill_reasons,
    compute_modes,
)
from millwright.sources.store import Location
from millwright.workspace import stage


def build_canonical_forms(df: DataFrame, min_orders: int) -> DataFrame:
    """Map each ``form`` (a lowercased, stripped activity) to its ``canonical_activity``.

    The canonical activity is the longest prefix that ends at a word boundary and is itself a form used by at least
    ``min_orders`` orders. A form with no such prefix maps to itself.
    """
    order_count = F.count_distinct("numero_otm").alias("n_orders")
    forms = stage(
        df.filter("actividad IS NOT NULL")
        .groupBy(lowercase_and_strip("actividad").alias("form"))
        .agg(order_count)
    )
    frequent_forms = (
        forms.filter(F.col("n_orders") >= min_orders)
        .selectExpr("form AS beginning")
        .filter("beginning != ''")
    )
    max_length = frequent_forms.agg(F.max(F.length("beginning"))).first()[0] or 0
    prefixes = (
        forms.select(
            "form",
            F.explode(
                F.sequence(F.lit(0), F.least(F.length("form"), F.lit(max_length)))
            ).alias("size"),
        )
        .filter(~F.substring("form", F.col("size") + 1, 1).rlike(r"[\p{L}\p{N}\p{M}]"))
        .select("form", F.left("form", "size").alias("beginning"))
    )
    # Prefixes of the same string sort by length, so max() picks the longest match.
    matches_by_form = skew_join(
        prefixes, frequent_forms, "beginning", "left_semi", exploded=True
    ).groupBy("form")
    with_prefix = forms.join(
        matches_by_form.agg(F.max("beginning").alias("beginning")), "form", "left"
    )
    return stage(
        with_prefix.select(
            "form", F.coalesce("beginning", "form").alias("canonical_activity")
        )
    )


def canonical_activities(
    spark: SparkSession, source: Location, min_orders: int = 3
) -> DataFrame:
    """Impute reasons by canonical instead of raw activity. ``previous_reason`` holds the standard rule's result."""
    maintenance_df = read_maintenance_rows(spark, source)
    reschedules = reschedule_rows(maintenance_df).select(
        "src_id", *RULE_COLUMNS, F.col("reason").alias("given")
    )
    reschedules = stage(
        reschedules.withColumn("form", lowercase_and_strip("actividad"))
    )
    baseline = fill_reasons(reschedules, compute_modes(reschedules)).withColumnRenamed(
        "reason", "previous_reason"
    )
    canonical = long_tail_join(
        baseline,
        build_canonical_forms(maintenance_df, min_orders),
        ["form"],
        keys_like=reschedules,
    ).selectExpr(
        "src_id",
        "actividad AS typed",
        "canonical_activity AS actividad",
        "estado_actividad",
        "given AS reason",
        "previous_reason",
    )
    canonical = stage(canonical)
    return fill_reasons(canonical, compute_modes(canonical)).selectExpr(
        "src_id",
        "typed AS actividad",
        "actividad AS canonical_activity",
        "reason",
        "origin",
        "previous_reason",
    )
