"""Cluster unmatched purchase texts into topics to find goods and services missing from the vocabularies."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.operators.grouping import standing, top_per_group
from millwright.operators.lookup import skew_join
from millwright.plans.models.word_usage import (
    read_texts_with_head_word,
    build_context_vectors,
)
from millwright.plans.purchases.texts import KINDS
from millwright.sources.store import Location
from millwright.workspace import stage

WORDS_PER_TOPIC = 8

# Vector size for signed feature hashing of contexts, which approximately preserves cosine similarity.
_DIMENSIONS = 256
_SELF_CONTEXT_WEIGHT = 0.3
_SEED = 11


def assign_topics(texts: DataFrame, topics_per_kind: int) -> DataFrame:
    """Add a ``topic`` column by clustering the context vectors of the texts' head words.

    Texts without a head word get a null topic.
    """
    head_words = texts.filter("head IS NOT NULL").select("kind", "head").distinct()
    # Add each head word as its own context so that frequent ones stay separable when all have similar contexts.
    self_context = head_words.selectExpr(
        "kind", "head", "head AS context", f"{_SELF_CONTEXT_WEIGHT}D AS strength"
    )
    sign = F.when(F.xxhash64("context") < 0, -1).otherwise(1)
    dense_array = F.expr(
        f"transform(sequence(0, {_DIMENSIONS - 1}), axis -> coalesce(value_at[axis], 0D))"
    )
    vectors = stage(
        build_context_vectors(texts, "head")
        .unionByName(self_context)
        .groupBy("kind", "head", F.pmod(F.hash("context"), _DIMENSIONS).alias("axis"))
        .agg(F.sum(sign * F.col("strength")).alias("value"))
        .groupBy("kind", "head")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("axis", "value"))).alias(
                "value_at"
            )
        )
        .select("kind", "head", array_to_vector(dense_array).alias("features"))
    )
    clusters = [
        _cluster_head_words(
            vectors.filter(F.col("kind") == kind.name), texts, topics_per_kind
        )
        for kind in KINDS
    ]
    return skew_join(texts, stage(reduce(DataFrame.union, clusters)), ["kind", "head"])


def unmatched_text_topics(
    spark: SparkSession, source: Location, topics_per_kind: int = 16
) -> DataFrame:
    """Return each kind's unmatched-text topics, ranked by line count, with their top words and most frequent text.

    Every unmatched text belongs to exactly one topic. Texts without a head word form a separate topic.
    """
    texts = assign_topics(
        read_texts_with_head_word(spark, source).filter("term IS NULL"), topics_per_kind
    )
    topic_keys = ["kind", "topic"]
    word_counts = texts.groupBy(*topic_keys, "head").agg(F.sum("n_lines").alias("n"))
    top_words = (
        top_per_group(
            word_counts, topic_keys, [F.desc("n"), "head"], WORDS_PER_TOPIC, "place"
        )
        .groupBy(*topic_keys)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "head")))["head"], " "
            ).alias("top_words")
        )
    )
    topic_stats = texts.groupBy(*topic_keys).agg(
        F.count("*").alias("n_texts"),
        F.sum("n_lines").alias("n_lines"),
        F.min(standing("expanded", "n_lines"))["value"].alias("example_text"),
    )
    # Window partitions stay small because there is only one row per topic.
    kind_window = Window.partitionBy("kind")
    return skew_join(topic_stats, top_words, topic_keys, null_safe=True).select(
        "kind",
        F.row_number()
        .over(kind_window.orderBy(F.desc("n_lines"), "example_text"))
        .alias("topic_rank"),
        "top_words",
        "example_text",
        "n_texts",
        "n_lines",
        (F.col("n_lines") / F.sum("n_lines").over(kind_window)).alias("line_share"),
    )


def _cluster_head_words(
    vectors: DataFrame, texts: DataFrame, n_clusters: int
) -> DataFrame:
    """Fit k-means on head word vectors weighted by line count, and assign each word to its nearest centroid."""
    if vectors.isEmpty():
        return vectors.select("kind", "head", F.lit(0).alias("topic"))
    # K-means initialization ignores weights. Using one row per text makes typos unlikely initial centroids.
    train_df = skew_join(
        texts.select("kind", "head", "n_lines"), vectors, ["kind", "head"], "inner"
    )
    # Only the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=n_clusters,
        distanceMeasure="cosine",
        weightCol="n_lines",
        solver="row",
        seed=_SEED,
    )
    model = k_means.fit(train_df.sortWithinPartitions("head", "n_lines"))
    return model.transform(vectors).select(
        "kind", "head", F.col("prediction").alias("topic")
    )
