"""Impute missing reschedule reasons and evaluate the imputation.

A missing reason is imputed with the mode for the row's activity, falling back to the mode for its status. Only
reasons that planners entered on reschedules count as votes; original plans and imputed reasons are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.dates import month_of
from millwright.operators.grouping import standing, top_per_group, global_sum
from millwright.operators.imputation import (
    GROUP_KEY,
    Levels,
    fill_missing,
    group_modes,
    key_columns,
    tally_votes,
    explode_group_levels,
)
from millwright.plans.reschedules.history import (
    count_reschedules,
    read_maintenance_rows,
    reschedule_rows,
)
from millwright.sources.store import Location
from millwright.workspace import stage

IMPUTATION_LEVELS = (("actividad",), ("estado_actividad",))
DETAILED_IMPUTATION_LEVELS = (
    ("codigo_interno", "actividad"),
    ("nombre_faena", "actividad"),
    *IMPUTATION_LEVELS,
)

# Columns required by the standard imputation rule.
RULE_COLUMNS = ("actividad", "estado_actividad", "reason")

# Origin labels, indexed by the imputation level that supplied the reason.
ORIGINS = ("given", "activity", "status")
UNRESOLVED = "unresolved"


def get_level_origin(level_column: str) -> Column:
    """Map a standard imputation level to its origin label."""
    return F.coalesce(F.get(F.lit(list(ORIGINS)), level_column), F.lit(UNRESOLVED))


def count_reason_votes(df: DataFrame) -> DataFrame:
    """Count votes per group and reason, using only the reschedules in ``df``."""
    return tally_votes(
        count_reschedules(df, *RULE_COLUMNS), "reason", IMPUTATION_LEVELS, "n"
    )


def count_votes(
    reschedules: DataFrame,
    levels: Levels = IMPUTATION_LEVELS,
    weight: str | None = None,
) -> DataFrame:
    """Count votes in rows already filtered to reschedules, optionally weighted by the ``weight`` column."""
    counts = reschedules.groupBy(*key_columns(levels), "reason").agg(
        F.sum(weight or F.lit(1)).alias("n")
    )
    return tally_votes(counts, "reason", levels, "n")


def compute_modes(
    reschedules: DataFrame,
    levels: Levels = IMPUTATION_LEVELS,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's mode from :func:`count_votes` and stage the result for lookups."""
    return stage(group_modes(count_votes(reschedules, levels, weight), "reason"))


def fill_reasons(
    reschedules: DataFrame, modes: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Impute missing ``reason`` values with the standard rule and add each reason's ``origin``."""
    imputed = fill_missing(
        reschedules, "reason", IMPUTATION_LEVELS, modes, keys_like=keys_like
    )
    return imputed.withColumn("origin", get_level_origin("fill_level")).drop(
        "fill_level", "votes"
    )


def build_imputed_reschedules(df: DataFrame, *columns: str) -> DataFrame:
    """Return the reschedules in ``df`` with ``columns``, the given or imputed ``reason`` and its ``origin``."""
    reschedules = stage(
        reschedule_rows(df).select(*dict.fromkeys(["src_id", *columns, *RULE_COLUMNS]))
    )
    return fill_reasons(reschedules, compute_modes(reschedules)).select(
        *columns, "reason", "origin"
    )


def format_modes(modes: DataFrame) -> DataFrame:
    """Format the standard modes as a human-readable lookup table."""
    return modes.select(
        get_level_origin("level").alias("group_kind"),
        F.col("group")[0].alias("group_value"),
        F.col("mode").alias("mode_reason"),
        "mode_votes",
        "total_votes",
    )


def reason_modes(spark: SparkSession, source: Location) -> DataFrame:
    """Return the most frequent reason per activity and per status, with vote counts."""
    return format_modes(
        group_modes(count_reason_votes(read_maintenance_rows(spark, source)), "reason")
    )


def impute_reasons(spark: SparkSession, source: Location) -> DataFrame:
    """Return each reschedule's given or imputed reason and its origin."""
    return build_imputed_reschedules(
        read_maintenance_rows(spark, source), "src_id", "numero_otm"
    )


def impute_fallback_chain(
    spark: SparkSession, source: Location, levels: Levels = DETAILED_IMPUTATION_LEVELS
) -> DataFrame:
    """Impute reasons through a fallback chain of ``levels``, reporting the level used and its vote count."""
    maintenance_df = read_maintenance_rows(spark, source)
    reschedules = stage(
        reschedule_rows(maintenance_df).select("src_id", *key_columns(levels), "reason")
    )
    imputed = fill_missing(
        reschedules, "reason", levels, compute_modes(reschedules, levels)
    )
    return imputed.select("src_id", "reason", "fill_level", "votes")


def impute_point_in_time(spark: SparkSession, source: Location) -> DataFrame:
    """Impute missing reasons from earlier months' votes only, so that future data cannot leak into past reports."""
    maintenance_df = read_maintenance_rows(spark, source).withColumn(
        "month_start", month_of("recorded_at")
    )
    modes = stage(
        _compute_month_start_modes(
            count_reschedules(maintenance_df, *RULE_COLUMNS, "month_start")
        )
    )
    missing = (
        reschedule_rows(maintenance_df)
        .filter("reason IS NULL")
        .select("src_id", "month_start", *RULE_COLUMNS)
    )
    imputed = fill_missing(
        missing,
        "reason",
        IMPUTATION_LEVELS,
        modes,
        within=["month_start"],
        keys_like=maintenance_df,
    )
    return imputed.select(
        "src_id",
        "month_start",
        "reason",
        get_level_origin("fill_level").alias("origin"),
    )


def imputation_backtest(spark: SparkSession, source: Location) -> DataFrame:
    """Measure the rule's leave-one-out accuracy on the given reasons, per activity and origin."""
    maintenance_df = read_maintenance_rows(spark, source)
    labeled = stage(
        count_reschedules(maintenance_df, *RULE_COLUMNS).filter("reason IS NOT NULL")
    )
    leave_one_out_modes = stage(
        _compute_leave_one_out_modes(
            tally_votes(labeled, "reason", IMPUTATION_LEVELS, "n")
        )
    )
    predictions = fill_missing(
        labeled.withColumn("restorable", F.lit(None).cast("string")),
        "restorable",
        IMPUTATION_LEVELS,
        leave_one_out_modes,
    )
    return (
        predictions.groupBy("actividad", get_level_origin("fill_level").alias("origin"))
        .agg(
            F.sum("n").alias("n_tested"),
            F.sum(_count_when(F.col("restorable") == F.col("reason"))).alias(
                "n_correct"
            ),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_tested"))
    )


def imputation_shift(spark: SparkSession, source: Location) -> DataFrame:
    """Compare each reason's share of reschedules before and after imputation, which favours frequent reasons."""
    counts = stage(
        count_reschedules(read_maintenance_rows(spark, source), *RULE_COLUMNS)
    )
    count_columns = ("n_given", "n_from_activity", "n_from_status")
    origin_counts = [
        F.sum(_count_when(F.col("origin") == origin)).alias(name)
        for origin, name in zip(ORIGINS, count_columns)
    ]
    resolved = fill_reasons(counts, compute_modes(counts, weight="n")).filter(
        "reason IS NOT NULL"
    )
    reason_counts = stage(
        resolved.groupBy("reason").agg(*origin_counts, F.sum("n").alias("n"))
    )
    return reason_counts.select(
        "reason",
        *count_columns,
        (F.col("n_given") / global_sum(reason_counts, "n_given")).alias("share_before"),
        (F.col("n") / global_sum(reason_counts, "n")).alias("share_after"),
    )


def _count_when(condition: Column) -> Column:
    return F.when(condition, F.col("n")).otherwise(0)


def _compute_month_start_modes(counts: DataFrame) -> DataFrame:
    """Compute each group's mode as of the start of every month in which it has a reschedule.

    Cumulative vote counts never decrease, so the mode at any point is the reason with the highest running total
    seen so far. Both windows have at most one row per month in each partition.
    """
    monthly_counts = (
        explode_group_levels(counts, IMPUTATION_LEVELS)
        .groupBy(*GROUP_KEY, "reason", "month_start")
        .agg(F.sum("n").alias("n"))
    )
    running_total = F.sum("n").over(
        Window.partitionBy(*GROUP_KEY, "reason").orderBy("month_start")
    )
    prior_months_window = (
        Window.partitionBy(*GROUP_KEY)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        monthly_counts.withColumn(
            "standing",
            F.when(F.col("reason").isNotNull(), standing("reason", running_total)),
        )
        .groupBy(*GROUP_KEY, "month_start")
        .agg(F.min("standing").alias("standing"))
        .withColumn("leader", F.min("standing").over(prior_months_window))
        .filter("leader IS NOT NULL")
        .selectExpr(
            "level",
            "`group`",
            "month_start",
            "leader.value AS mode",
            "-leader.deficit AS mode_votes",
        )
    )


def _compute_leave_one_out_modes(vote_counts: DataFrame) -> DataFrame:
    """Return the mode of each group with multiple votes, or null if holding out one of its votes changes the mode.

    No other reason can be predicted correctly: holding out one of its votes only widens the gap to the mode.
    """
    top_two = top_per_group(
        vote_counts, GROUP_KEY, [F.desc("votes"), "reason"], 2, "place"
    )
    remaining_votes = F.col("votes") - (F.col("place") == 1).cast("long")
    mode = F.min_by("reason", "place")
    is_mode_unchanged = F.min(standing("reason", remaining_votes))["value"] == mode
    groups = top_two.groupBy(*GROUP_KEY).agg(
        F.when(is_mode_unchanged, mode).alias("mode"),
        F.max("votes").alias("mode_votes"),
        F.sum("votes").alias("votes"),
    )
    return groups.filter("votes > 1").drop("votes")
