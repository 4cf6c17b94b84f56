"""Item classifier trained on manually labelled lines, for descriptions the vocabulary does not match."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.terms import normalize_and_expand, find_first_phrase
from millwright.functions.text import character_ngrams
from millwright.operators.learning import classify, build_features
from millwright.operators.lookup import skew_join
from millwright.operators.projection import with_columns_no_pushdown
from millwright.operators.skew import repartition_evenly
from millwright.plans.models import DEFAULT_CUTOFF
from millwright.plans.purchases.texts import ITEM, read_labels, read_lines
from millwright.sources.store import Location
from millwright.workspace import stage


def with_item_features(lines: DataFrame) -> DataFrame:
    """Add the ``traits`` feature column, built from each line's ``expanded`` text and ``rule_term``.

    Features include whole words and their character 4-grams, for robustness to plurals, truncation and typos.
    Spanish puts the noun first, so the first two words also get positional features, and the first gets trigrams.
    """
    tokenized = with_columns_no_pushdown(
        lines,
        words=F.regexp_extract_all(
            F.coalesce("expanded", F.lit("")), F.lit(r"\p{L}{3,}"), 0
        ),
    )
    first_word = F.get("words", 0)
    second_word = F.get("words", 1)
    features = F.concat(
        build_features(rule="rule_term", first=first_word),
        # A missing second word carries no signal about the item, so omit the feature.
        F.when(second_word.isNotNull(), build_features(second=second_word)).otherwise(
            F.array()
        ),
        F.transform("words", _add_boundary_markers),
        F.flatten(
            F.transform(
                F.array_distinct("words"),
                lambda word: character_ngrams(_add_boundary_markers(word), 4),
            )
        ),
        character_ngrams(_add_boundary_markers(first_word), 3),
    )
    return tokenized.withColumn("traits", F.array_distinct(features)).drop("words")


def learned_item_classifier(
    spark: SparkSession, source: Location, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on labelled lines requested before ``cutoff`` and classify every line using only its item text."""
    labels = read_labels(spark, source).withColumn("is_labelled", F.lit(True))
    line_role = (
        F.when(F.col("is_labelled").isNull(), "unlabelled")
        .when(F.to_date("requested_at") < cutoff, "train")
        .otherwise("test")
    )
    lines = read_lines(spark, source, "requested_at", ITEM.column).join(
        labels, "line_id", "left"
    )
    lines = stage(
        with_columns_no_pushdown(
            lines, expanded=normalize_and_expand(ITEM.column)
        ).select(
            "line_id",
            line_role.alias("line_role"),
            "expanded",
            find_first_phrase("expanded", ITEM.terms).alias("rule_term"),
            F.col("item_label").alias("label"),
        )
    )
    text_keys = ["expanded", "rule_term"]
    examples = (
        lines.filter("line_role = 'train'")
        .groupBy(*text_keys, "label")
        .agg(F.count("*").alias("weight"))
    )
    predictions = classify(
        with_item_features(examples),
        with_item_features(
            repartition_evenly(lines.select(*text_keys).distinct(), *text_keys)
        ),
    )
    scored = skew_join(lines, stage(predictions), text_keys, null_safe=True)
    return scored.selectExpr(
        "line_id", "line_role", "rule_term", "predicted AS predicted_label"
    )


def _add_boundary_markers(word: Column) -> Column:
    return F.concat_ws("", F.lit("^"), word, F.lit("$"))
