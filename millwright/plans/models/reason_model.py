"""Predict reschedule reasons from several fields jointly, whereas the standard rule uses one field at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.dates import day_of, days_between, log2_day_bucket
from millwright.functions.normalization import lowercase_and_strip
from millwright.operators.learning import classify, build_features
from millwright.operators.lookup import skew_join
from millwright.plans.models import DEFAULT_CUTOFF
from millwright.plans.reschedules.history import read_maintenance_rows, reschedule_rows
from millwright.plans.reschedules.reasons import (
    RULE_COLUMNS,
    fill_reasons,
    compute_modes,
)
from millwright.sources.store import Location
from millwright.workspace import stage


def learned_reason_imputation(
    spark: SparkSession, source: Location, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on reasons recorded before ``cutoff`` and predict the reason for all remaining reschedules.

    Each row also includes its recorded reason, if any, and a baseline from the standard rule on the same training set.
    """
    history = read_maintenance_rows(spark, source)
    features = build_features(
        activity=lowercase_and_strip("actividad"),
        status=lowercase_and_strip("estado_actividad"),
        site=lowercase_and_strip("nombre_faena"),
        slip=log2_day_bucket(days_between("fecha_original", "fecha_inicio")),
    )
    is_training = F.col("reason").isNotNull() & (day_of("recorded_at") < cutoff)
    reschedules = stage(
        reschedule_rows(history).select(
            "src_id",
            *RULE_COLUMNS,
            features.alias("traits"),
            is_training.alias("trains"),
        )
    )
    train_df = reschedules.filter("trains")
    examples = stage(
        train_df.groupBy("traits", F.col("reason").alias("label")).agg(
            F.count("*").alias("weight")
        )
    )
    inference_df = reschedules.filter("NOT trains").withColumns(
        {"given_reason": F.col("reason"), "reason": F.lit(None).cast("string")}
    )
    predictions = stage(
        classify(
            examples,
            inference_df.select("traits")
            .distinct()
            .withColumn("profile", F.col("traits")),
        )
    )
    inference_df = inference_df.withColumnRenamed("traits", "profile")
    scored = skew_join(
        fill_reasons(inference_df, compute_modes(train_df)),
        predictions,
        "profile",
        keys_like=inference_df,
    )
    return scored.selectExpr(
        "src_id",
        "given_reason",
        "reason AS baseline_reason",
        "predicted AS predicted_reason",
        "confidence",
    )
