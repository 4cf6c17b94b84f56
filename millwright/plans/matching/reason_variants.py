"""Cluster spelling variants of reschedule reasons, which the dimension stores as separate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.normalization import normalize
from millwright.operators.components import connected_components
from millwright.operators.edit_distance import link_similar_texts
from millwright.operators.grouping import standing
from millwright.operators.lookup import skew_join
from millwright.plans.reschedules.history import (
    count_reschedules,
    read_maintenance_rows,
)
from millwright.sources.store import Location
from millwright.workspace import stage, stage_with_ids

# Shorter texts are not fuzzy-matched because two edits can produce an unrelated word.
MIN_FUZZY_LENGTH = 10


def reason_variant_clusters(spark: SparkSession, source: Location) -> DataFrame:
    """Return each non-null reason with its cluster's most frequent spelling and size.

    Reasons are linked if their normalized texts are equal, or are both at least ``MIN_FUZZY_LENGTH`` characters
    long and within edit distance 2. Clusters are the connected components of these links.
    """
    counts = count_reschedules(read_maintenance_rows(spark, source), "reason").filter(
        "reason IS NOT NULL"
    )
    reasons = stage_with_ids(
        counts.select(
            "reason", F.col("n").alias("n_rows"), normalize("reason").alias("text")
        )
    )
    normalized_texts = stage(
        reasons.filter("text IS NOT NULL").groupBy("text").agg(F.min("id").alias("id"))
    )
    components = connected_components(
        link_similar_texts(
            normalized_texts.filter(F.length("text") >= MIN_FUZZY_LENGTH)
        )
    )

    text_clusters = normalized_texts.withColumnRenamed("id", "node").join(
        components, "node", "left"
    )
    members = stage(
        skew_join(reasons, text_clusters, "text").select(
            "reason", "n_rows", F.coalesce("component", "node", "id").alias("cluster")
        )
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.min(standing("reason", "n_rows"))["value"].alias("canonical_reason"),
        F.count("*").alias("n_variants"),
        F.sum("n_rows").alias("cluster_rows"),
    )
    return skew_join(members, cluster_stats, "cluster", "inner").drop("cluster")
