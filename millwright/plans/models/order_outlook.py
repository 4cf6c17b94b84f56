"""Predict a maintenance order's reschedule risk and start date slip from the data available when it is opened."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.dates import day_of, days_between, log2_day_bucket
from millwright.functions.normalization import lowercase_and_strip
from millwright.operators.grouping import first_per_group
from millwright.operators.learning import (
    estimate_probability,
    estimate_value,
    build_features,
)
from millwright.plans.models import DEFAULT_CUTOFF
from millwright.plans.reschedules.history import read_maintenance_rows
from millwright.sources.store import Location
from millwright.workspace import stage

# Orders opened within this period before the cutoff have had little time to be rescheduled, so they are down-weighted.
LABEL_MATURITY_PERIOD = timedelta(days=30)
IMMATURE_LABEL_WEIGHT = 0.1


def build_order_features(history: DataFrame, cutoff: date) -> DataFrame:
    """Return each order's first-row features (``traits``), ``outcome``, and outcome as of ``cutoff`` (``known``)."""
    first_rows = first_per_group(
        history.drop("motivo_no_cumplimiento", "reason"),
        ["numero_otm"],
        ["recorded_at", "src_id"],
        _aggregate_outcome(F.lit(True)).alias("outcome"),
        _aggregate_outcome(day_of("recorded_at") < cutoff).alias("known"),
    )
    activity = lowercase_and_strip("actividad")
    features = build_features(
        site=lowercase_and_strip("nombre_faena"),
        machine="codigo_interno",
        machine_type=F.substring_index("codigo_interno", "-", 1),
        activity=activity,
        task=F.substring_index(activity, " ", 1),
        system=F.substring_index(activity, " ", -1),
        status=lowercase_and_strip("estado_actividad"),
        notice=log2_day_bucket(days_between("recorded_at", "fecha_inicio")),
        slip=log2_day_bucket(days_between("fecha_original", "fecha_inicio")),
    )
    opened_on = day_of("recorded_at").alias("opened_on")
    return first_rows.select(
        "numero_otm", opened_on, features.alias("traits"), "outcome", "known"
    )


def reschedule_risk_model(
    spark: SparkSession, source: Location, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted reschedule probability and actual outcome for orders opened on or after ``cutoff``."""
    train_df, test_df = _split(
        spark, source, cutoff, F.col("known.was_rescheduled").cast("int")
    )
    scored = estimate_probability(train_df, test_df, doubt=30.0)
    return scored.selectExpr(
        "numero_otm", "outcome.was_rescheduled", "predicted AS risk"
    )


def order_slip_model(
    spark: SparkSession, source: Location, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted and actual start date slip, in days, for orders opened on or after ``cutoff``.

    The label is log-transformed so that a placeholder date decades away does not dominate the fit.
    """
    train_df, test_df = _split(spark, source, cutoff, F.log1p("known.moved_days"))
    scored = estimate_value(train_df, test_df, doubt=30.0)
    return scored.selectExpr(
        "numero_otm",
        "outcome.moved_days",
        "expm1(greatest(predicted, 0D)) AS predicted_days",
    )


def _aggregate_outcome(condition: Column) -> Column:
    start_date = F.when(condition, F.col("fecha_inicio"))
    return F.struct(
        (F.count_if(condition) > 1).alias("was_rescheduled"),
        F.coalesce(days_between(F.min(start_date), F.max(start_date)), F.lit(0)).alias(
            "moved_days"
        ),
    )


def _split(
    spark: SparkSession, source: Location, cutoff: date, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split orders into a labelled training set opened before ``cutoff`` and a test set opened on or after it."""
    orders = stage(build_order_features(read_maintenance_rows(spark, source), cutoff))
    weight = F.when(F.col("opened_on") < cutoff - LABEL_MATURITY_PERIOD, 1.0).otherwise(
        IMMATURE_LABEL_WEIGHT
    )
    train_df = orders.filter(F.col("opened_on") < cutoff).select(
        "traits", label.alias("label"), weight.alias("weight")
    )
    return train_df, orders.filter(F.col("opened_on") >= cutoff)
