"""Models over categorical features, with weights stored in a table that scales with feature and label cardinality.

Each row has a ``traits`` array of distinct feature strings such as ``site=norte``. Training rows also have a
``label`` and a ``weight``, the number of rows they represent. Features not seen in training are ignored,
so every row gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.operators.grouping import first_per_group, mode_per_group
from millwright.operators.lookup import skew_join
from millwright.operators.skew import repartition_evenly
from millwright.workspace import stage, stage_with_ids

# A feature's votes for its most frequent label, and for labels with at least this share of its rows, are informative.
# They are counted first to prune labels that cannot win. The threshold does not affect the result.
MIN_INFORMATIVE_SHARE = 0.05

# Smoothing pseudo-counts for votes and confidence: unlabeled rows added to every feature to down-weight rare ones.
_VOTE_DOUBT, _CONFIDENCE_DOUBT = 0.3, 3.0
_RIDGE_PENALTY = 1.0

# Summation order across tasks is nondeterministic. Rounding keeps floating-point noise out of the results.
_DECIMALS, _VOTE_DECIMALS = 3, 12


def build_features(**values: Column | str) -> Column:
    """Build an array with one ``name=value`` feature per argument, treating null as its own category."""
    return F.array(
        *[F.concat_ws("=", F.lit(name), value) for name, value in values.items()]
    )


def classify(training_df: DataFrame, input_df: DataFrame) -> DataFrame:
    """Replace each row's ``traits`` with the top-voted label, ``predicted``, and a ``confidence``.

    A feature's vote for a label is the cube of that label's share of its rows, so one strong feature outweighs many
    weak ones. Any training label can be predicted, including null. Rows with no known feature get the most
    frequent label. Both columns are null if the training set is empty.
    """
    counts = (
        training_df.withColumn("trait", F.explode("traits"))
        .groupBy("trait", "label")
        .agg(F.sum("weight").alias("n"))
    )
    counts = stage(counts)
    shares = skew_join(
        counts, stage(mode_per_group(counts, ["trait"], "label", "n")), "trait", "inner"
    )
    votes = shares.selectExpr(
        "trait",
        "label",
        f"pow(n / (total_votes + {_VOTE_DOUBT}D), 3) AS vote",
        f"n / (total_votes + {_CONFIDENCE_DOUBT}D) AS chance",
        "label <=> mode AS is_mode",
        f"n >= {MIN_INFORMATIVE_SHARE} * total_votes OR label <=> mode AS is_telling",
    )

    input_df = stage_with_ids(input_df)
    grouped_votes = _get_candidate_votes(
        input_df.select("id", "traits"), stage(votes)
    ).groupBy("id", "label")
    vote_totals = grouped_votes.agg(
        F.expr("sum(vote) AS vote"), F.expr("sum(vote * chance) / sum(vote) AS chance")
    )
    top_labels = first_per_group(
        vote_totals, ["id"], [-F.round("vote", _VOTE_DECIMALS), "label"]
    )

    global_mode = mode_per_group(
        training_df.groupBy("label").agg(F.sum("weight").alias("n")), [], "label", "n"
    )
    default_label, default_share = global_mode.selectExpr(
        "mode", "mode_votes / total_votes"
    ).first()
    confidence = (
        F.lit(1.0) if default_share == 1 else F.coalesce("chance", F.lit(default_share))
    )
    return (
        input_df.drop("traits")
        .join(top_labels, "id", "left")
        .select(
            *input_df.drop("id", "traits").columns,
            F.nvl2("vote", "label", F.lit(default_label)).alias("predicted"),
            F.round(confidence, _DECIMALS).alias("confidence"),
        )
    )


def estimate_probability(
    training_df: DataFrame, input_df: DataFrame, doubt: float
) -> DataFrame:
    """Add ``predicted``, the probability that a row's binary label is 1. See :func:`estimate_value`."""
    total_weight, positive_rate, has_variance = _weighted_mean(training_df)
    if not has_variance:
        return input_df.withColumn(
            "predicted", F.lit((positive_rate * total_weight + 1) / (total_weight + 2))
        )
    scored = _fit_and_predict(
        LogisticRegression(regParam=_RIDGE_PENALTY / 10 / total_weight),
        training_df,
        input_df,
        positive_rate,
        doubt,
    )
    return scored.select(
        *input_df.columns,
        F.round(vector_to_array("probability")[1], _DECIMALS).alias("predicted"),
    )


def estimate_value(
    training_df: DataFrame, input_df: DataFrame, doubt: float
) -> DataFrame:
    """Add ``predicted``, the least-squares estimate of a row's numeric label, or 0 if the training set is empty.

    All rows must have the same feature fields in the same order. Each feature is target-encoded as the deviation of
    its mean label from the global mean, smoothed with ``doubt`` average rows. A regression then weights the fields.
    """
    total_weight, mean, has_variance = _weighted_mean(training_df)
    if not has_variance:
        return input_df.withColumn("predicted", F.lit(mean))
    scored = _fit_and_predict(
        LinearRegression(regParam=_RIDGE_PENALTY / total_weight),
        training_df,
        input_df,
        mean,
        doubt,
    )
    return scored.select(
        *input_df.columns, F.round("prediction", _DECIMALS).alias("predicted")
    )


def _get_candidate_votes(input_df: DataFrame, votes: DataFrame) -> DataFrame:
    """Return all votes from each row's features for that row's candidate labels."""
    candidates = stage(_get_candidate_labels(input_df, votes))
    exploded_df = (
        repartition_evenly(candidates.join(input_df, "id"), "id")
        .withColumn("trait", F.explode("traits"))
        .drop("traits")
    )
    votes = votes.select("trait", "label", "vote", "chance")
    candidate_votes = skew_join(
        exploded_df.filter("NOT is_open"),
        votes,
        ["trait", "label"],
        "inner",
        null_safe=True,
        exploded=True,
    )
    unpruned_votes = skew_join(
        exploded_df.filter("is_open").drop("label"),
        votes,
        "trait",
        "inner",
        exploded=True,
        repeated_keys=True,
    )
    return candidate_votes.unionByName(unpruned_votes)


def _get_candidate_labels(input_df: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the labels whose informative votes are close enough to a row's top score to win with the remaining votes.

    If even a label with no informative vote could win, return a single row flagged ``is_open`` for that id instead.
    """
    upper_bounds = votes.groupBy("trait").agg(
        F.expr("max(IF(is_telling, 0D, vote)) AS ceiling")
    )
    informative_votes = stage(votes.filter("is_telling").join(upper_bounds, "trait"))
    exploded_df = repartition_evenly(input_df, "id").select(
        "id", F.explode("traits").alias("trait")
    )
    grouped_votes = skew_join(
        exploded_df, informative_votes, "trait", "inner", exploded=True
    ).groupBy("id", "label")
    # Every feature has exactly one mode, so its upper bound is counted once per input row.
    vote_totals = grouped_votes.agg(
        F.expr("sum(vote) AS vote"), F.expr("sum(IF(is_mode, ceiling, 0D)) AS ceiling")
    )
    id_window = Window.partitionBy("id")
    threshold = (
        F.max("vote").over(id_window)
        - F.sum("ceiling").over(id_window)
        - 10.0 ** (1 - _VOTE_DECIMALS)
    )
    candidates = vote_totals.withColumn("needed", threshold).filter("vote >= needed")
    return candidates.selectExpr(
        "id", "needed <= 0 AS is_open", "IF(needed <= 0, NULL, label) AS label"
    ).distinct()


def _weighted_mean(training_df: DataFrame) -> tuple[int, float, bool]:
    """Return the total weight, the weighted mean label, and whether the labels vary."""
    summary = training_df.selectExpr(
        "sum(weight)", "sum(weight * label) / sum(weight)", "min(label) < max(label)"
    )
    total_weight, mean, has_variance = summary.first()
    return total_weight or 0, mean or 0.0, bool(has_variance)


def _fit_and_predict(
    estimator: Estimator,
    training_df: DataFrame,
    input_df: DataFrame,
    mean: float,
    doubt: float,
) -> DataFrame:
    combined_df = training_df.unionByName(input_df, allowMissingColumns=True)
    combined_df = stage_with_ids(
        combined_df.withColumn("excess", F.col("weight") * (F.col("label") - mean))
    )
    exploded_df = combined_df.select(
        "id", "weight", "excess", F.posexplode("traits").alias("kind", "trait")
    )
    feature_totals = exploded_df.filter("weight IS NOT NULL").groupBy("trait")
    feature_totals = stage(
        feature_totals.agg(
            F.sum("weight").alias("all_weight"), F.sum("excess").alias("all_excess")
        )
    )

    # Use leave-one-out encoding, or target leakage would make the regression overfit to the rarest features.
    residual, weight = (
        F.zeroifnull(f"all_{name}") - F.zeroifnull(name)
        for name in ("excess", "weight")
    )
    encoding = F.struct("kind", F.round(residual / (weight + doubt), 6).alias("effect"))
    features = array_to_vector(F.sort_array(F.collect_list(encoding))["effect"]).alias(
        "features"
    )
    encoded_df = stage(
        combined_df.join(
            skew_join(exploded_df, feature_totals, "trait", exploded=True)
            .groupBy("id")
            .agg(features),
            "id",
        )
    )
    model = estimator.setParams(weightCol="weight", standardization=False).fit(
        encoded_df.filter("weight IS NOT NULL")
    )
    return model.transform(encoded_df.filter("weight IS NULL"))
