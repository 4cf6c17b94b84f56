"""Hard negative mining for contrastive training: find rows with other labels that score slightly below a positive.

The search is exact. Rows are hash-partitioned into shards and anchors into blocks, both of bounded size. Each task runs
the threshold algorithm for one block's anchors over one shard's sorted lists, and Spark merges the per-task top-k
results. Partitioning is independent of labels and vectors, so neither large classes nor duplicates cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import list_to_numpy, factorize
from millwright.llm.batches import Columns, map_groups
from millwright.llm.sorted_lists import SortedLists
from millwright.operators.grouping import top_per_group
from millwright.operators.skew import repartition_evenly
from millwright.workspace import stage, stage_with_ids

_MAX_SCORE = 2**63 - 1
_MATCH_COLUMNS = ("anchor", "positive_rank", "vec_id", "score")

Rows = Mapping[str, pa.Array]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    *,
    shard_values: int = 2**18,
) -> DataFrame:
    """Find the top negatives for each anchor-positive pair that score within the ``percent`` range of the positive.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, then ascending ``vec_id``. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score``, ``negative_score`` and ``positive_rank``.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Duplicate rows count separately in every role, but a row with the anchor's id is never its positive or
    negative. A positive with no negative in its score window produces no output, as is always the case if it scores
    below 0. Raises ``ValueError`` if components are so large that a score could overflow 64 bits.

    Args:
        embeddings: DataFrame with ``vec_id``, ``embedding`` and ``label``. Other columns are ignored.
        is_anchor: Predicate that selects the anchors. All rows are candidates.
        n_positives: Number of top-scoring rows with the anchor's label to use as positives.
        n_negatives: Maximum number of rows with other labels to return per positive.
        percent: Minimum and maximum score of a negative, as percentages of the positive's score.
        scale: Quantization steps per unit. Components are rounded down.
        shard_values: Approximate number of components per shard; a block holds eight times as many. Does not affect
            the result.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= percent[0] < percent[1] <= 100:
        raise ValueError(
            "ask for at least one positive and negative, within rising percentages from 0 to 100"
        )
    quantized = stage_with_ids(_quantize_embeddings(embeddings, is_anchor, scale))
    grid = _SearchGrid.over(quantized, shard_values)
    anchors = quantized.filter("is_anchor").selectExpr(
        "id AS anchor",
        "vec_id AS anchor_id",
        "label AS anchor_label",
        "vector AS anchor_vector",
    )
    positives = grid.best(anchors, _SearchCell.positives, n_positives)
    positives = stage(
        positives.selectExpr(
            "anchor",
            "rank AS positive_rank",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    scores = positives.groupBy("anchor").agg(
        F.sort_array(F.collect_list("positive_score"), False).alias("scores")
    )
    negatives = grid.best(
        anchors.join(scores, "anchor"),
        partial(_SearchCell.negatives, percent=percent),
        n_negatives,
    )
    triplets = negatives.join(positives, ["anchor", "positive_rank"]).join(
        anchors.select("anchor", "anchor_id"), "anchor"
    )
    return triplets.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
        "positive_rank",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    )
    return valid_df.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )


@dataclass(frozen=True)
class _SearchGrid:
    """The cross product of the shards of the staged ``rows`` and the anchor blocks."""

    rows: DataFrame
    n_shards: int
    n_blocks: int
    width: int
    integers: type

    @classmethod
    def over(cls, df: DataFrame, shard_values: int) -> _SearchGrid:
        agg_exprs = ["count(*)", "count_if(is_anchor)", "max(size(vector))"]
        agg_exprs += ["min(array_min(vector))", "max(array_max(vector))"]
        n_rows, n_anchors, width, min_value, max_value = (
            value or 1 for value in df.selectExpr(*agg_exprs).first()
        )
        score_bound = width * max(-min_value, max_value) ** 2
        if score_bound > _MAX_SCORE:
            raise ValueError(
                "the scores might not fit in 64 bits: normalize the vectors or lower the scale"
            )
        n_shards, n_blocks = (
            math.ceil(count * width / shard_values) for count in (n_rows, n_anchors / 8)
        )
        return cls(
            df, n_shards, n_blocks, width, np.int32 if score_bound < 2**31 else np.int64
        )

    def best(
        self,
        anchors: DataFrame,
        search: Callable[[_SearchCell, int], Iterable[tuple]],
        k: int,
    ) -> DataFrame:
        """Search every cell and return the top ``k`` matches, with their ``rank``, per anchor and positive."""
        width, dtype = self.width, self.integers

        def search_cell(shard: Rows, block: Rows) -> Columns:
            matches = search(_SearchCell(shard, block, width, dtype), k)
            chunks = [
                np.zeros((len(_MATCH_COLUMNS), 0), np.int64),
                *(np.broadcast_arrays(*chunk) for chunk in matches),
            ]
            return dict(zip(_MATCH_COLUMNS, np.concatenate(chunks, axis=1)))

        shard = F.pmod(F.xxhash64("id"), self.n_shards)
        block = F.pmod(F.hash("anchor"), self.n_blocks)
        shard_cells = F.sequence(shard * self.n_blocks, (shard + 1) * self.n_blocks - 1)
        block_cells = F.sequence(
            block.cast("long"),
            F.lit(self.n_shards * self.n_blocks - 1),
            F.lit(self.n_blocks),
        )
        shards = repartition_evenly(
            self.rows.select(
                F.explode(shard_cells).alias("cell"), "vec_id", "label", "vector"
            ),
            "cell",
        )
        blocks = repartition_evenly(
            anchors.withColumn("cell", F.explode(block_cells)), "cell"
        )
        schema = "anchor long, positive_rank int, vec_id long, score long"
        matches = map_groups(shards, "cell", search_cell, schema, beside=blocks)
        return top_per_group(
            matches, ["anchor", "positive_rank"], [F.desc("score"), "vec_id"], k, "rank"
        )


class _SearchCell:
    """One shard, sorted by id, paired with one anchor block. Searches yield chunks of the ``_MATCH_COLUMNS``."""

    def __init__(self, shard: Rows, block: Rows, width: int, dtype: type) -> None:
        order = np.argsort(shard["vec_id"].to_numpy())
        labels = factorize(pa.concat_arrays([shard["label"], block["anchor_label"]]))
        self.ids = shard["vec_id"].to_numpy()[order]
        self.labels = labels[order]
        self.vectors = _to_matrix(shard["vector"], width, dtype)[order]
        self.block = block
        self.anchor_labels = labels[len(order) :]
        self.anchors = block["anchor"].to_numpy()
        self.anchor_ids = block["anchor_id"].to_numpy()
        self.anchor_vectors = _to_matrix(block["anchor_vector"], width, dtype)

    def positives(self, k: int) -> Iterable[tuple]:
        """Yield each anchor's top ``k`` rows with the same label."""
        unbounded_window = np.array([-_MAX_SCORE]), np.array([_MAX_SCORE])
        for label in np.intersect1d(self.labels, self.anchor_labels):
            label_rows = np.flatnonzero(self.labels == label)
            index = SortedLists(self.vectors[label_rows])
            ids = self.ids[label_rows]
            for i in np.flatnonzero(self.anchor_labels == label):
                matches = index.search(
                    self.anchor_vectors[i],
                    *unbounded_window,
                    k,
                    ids == self.anchor_ids[i],
                )
                yield self.anchors[i], 0, ids[matches.rows], matches.scores

    def negatives(self, k: int, percent: tuple[int, int]) -> Iterable[tuple]:
        """Yield the top ``k`` rows with other labels in each positive's score window, using one scan per anchor."""
        index = SortedLists(self.vectors)
        for i, scores in enumerate(self.block["scores"].to_pylist()):
            windows = [
                (rank, low, high)
                for rank, score in enumerate(scores, start=1)
                if (low := -(-percent[0] * score // 100))
                <= (high := percent[1] * score // 100)
            ]
            if windows:
                ranks, lows, highs = np.array(windows).T
                is_excluded = (self.labels == self.anchor_labels[i]) | (
                    self.ids == self.anchor_ids[i]
                )
                matches = index.search(
                    self.anchor_vectors[i], lows, highs, k, is_excluded
                )
                yield self.anchors[i], ranks[matches.windows], self.ids[
                    matches.rows
                ], matches.scores


def _to_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    offsets, values = list_to_numpy(vectors)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
