"""Connected components that scale to long paths and high-degree nodes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.lookup import skew_join
from millwright.workspace import stage

LOCAL_EDGE_LIMIT_SETTING = "spark.millwright.lastLinks"
DEFAULT_LOCAL_EDGE_LIMIT = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with its ``component``, identified by a representative node.

    ``edges`` is an undirected edge list with columns ``one`` and ``other``. Each iteration merges every node into
    the neighbour with the smallest hash, contracting the graph by a constant factor regardless of its topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Once the edge count is at most
    ``spark.millwright.lastLinks``, a single small task resolves the remaining edges with union-find.
    """
    local_edge_limit = int(
        edges.sparkSession.conf.get(
            LOCAL_EDGE_LIMIT_SETTING, str(DEFAULT_LOCAL_EDGE_LIMIT)
        )
    )
    contractions = []
    edges = stage(_canonicalize_edges(edges))
    while edges.count() > local_edge_limit:
        contractions.append(stage(_choose_merge_targets(edges, seed=len(contractions))))
        merged = edges
        for endpoint in ("one", "other"):
            merged = skew_join(
                merged,
                contractions[-1].withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
                keys_like=edges,
            )
            merged = merged.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = stage(_canonicalize_edges(merged))

    labels = stage(_union_find(edges))
    for contraction in reversed(contractions):
        joined = skew_join(contraction, labels.toDF("component", "final"), "component")
        labels = stage(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return ordered.filter("one != other").distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    left_if_smaller = F.when(
        F.xxhash64("one", F.lit(seed)) < F.xxhash64("other", F.lit(seed)), F.col("one")
    )
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.coalesce(left_if_smaller, "other").alias("to"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("to", F.xxhash64("to", F.lit(seed))).alias("component")
    )


def _union_find(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents, schema = {}, None

        def find_root(node: object) -> object:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            schema = batch.schema
            for left, right in zip(*batch.to_pydict().values()):
                parents[find_root(left)] = find_root(right)
        if parents:
            yield pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema=schema
            )

    pairs = edges.toDF("node", "component")
    return pairs.coalesce(1).mapInArrow(label_components, pairs.schema)
