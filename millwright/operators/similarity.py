"""Match each query text to its most similar target by the Jaccard index of their character trigrams.

The texts are sorted repeatedly, each time by a different selection of MinHash values, which tends to make similar
texts adjacent (Bawa, Condie and Ganesan, "LSH Forest", 2005). In each tree, a query is compared with the nearest
target on either side. This takes constant work per text and gives a lower bound on its best similarity (``bar``).

An exact search then finds the best target at or above that threshold, using prefix filtering. With trigrams ranked
from rare to common, two texts can overlap only from their first shared trigram on, so they need to be joined only
on their rarest ones (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The higher the
threshold, the shorter the prefix. If even the rarest trigram is frequent, as with stock numbers, its texts are
joined on their rarest two, and so on.

Only texts are shuffled, into blocks of bounded size. The far more numerous candidate pairs and longer prefixes stay
local to the task that processes a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.text import character_ngrams
from millwright.operators.grouping import first_per_group
from millwright.operators.lookup import skew_join
from millwright.operators.numbering import number_rows
from millwright.operators.skew import (
    CHUNKS_PER_PARTITION,
    get_shuffle_partitions,
    repartition_evenly,
)
from millwright.operators.text_block import TextBlock
from millwright.session import with_shuffle_cleanup
from millwright.workspace import (
    distribute_package,
    stage,
    new_staging_folder,
    staging_scope,
)

GRAM_SIZE = 3
NUM_TREES = 48

BLOCK_GRAMS_SETTING = "spark.millwright.blockGrams"
DEFAULT_BLOCK_GRAMS = 2_000_000

# A grove is a group of trees with the same MinHash prefix, which lets them share one Spark sort.
_TREES_PER_GROVE, _GROVE_HASHES = 16, 3
_BLOCK_COLUMNS = ("id", "is_target", "size", "bar", "grams")
_PAIRS_SCHEMA = "id BIGINT, target_id BIGINT"
_MATCHES_SCHEMA = f"{_PAIRS_SCHEMA}, similarity DOUBLE"


def find_nearest_texts(
    texts: DataFrame, min_similarity: float, trees: int = NUM_TREES
) -> DataFrame:
    """Return the most similar target for each non-target text, if its similarity is at least ``min_similarity``.

    Args:
        texts: Distinct rows of ``text`` and ``is_target``.
        min_similarity: The minimum Jaccard index for a match. Must be greater than 0.
        trees: The number of LSH trees. More trees reduce the exact search's work without changing the result.

    Returns:
        The columns ``text``, ``target_text`` and the exact ``similarity``. Ties are broken by the lowest hash.
    """
    if not (0 < min_similarity <= 1 and trees > 0):
        raise ValueError(
            "min_similarity must lie in (0, 1], and at least one tree is needed"
        )
    spark = texts.sparkSession
    min_threshold = float(min_similarity)
    output_path = new_staging_folder(spark)
    with staging_scope(spark):
        texts = with_trigrams(with_shuffle_cleanup(texts))
        lower_bounds = (
            find_candidate_pairs(texts, trees, min_threshold)
            .groupBy("id")
            .agg(F.max("similarity").alias("bar"))
        )
        thresholds = (
            texts.select("id")
            .join(lower_bounds, "id", "left")
            .fillna({"bar": min_threshold})
        )
        best_matches = stage(
            first_per_group(
                rivals(texts, thresholds, best_only=True),
                ["id"],
                [-F.col("similarity"), "target_id"],
            )
        )
        targets = texts.filter("is_target").selectExpr(
            "id AS target_id", "text AS target_text"
        )
        result_df = skew_join(best_matches, targets, "target_id").join(
            texts.filter("NOT is_target"), "id"
        )
        result_df = stage(
            result_df.select("text", "target_text", "similarity"), output_path
        )
    return spark.read.schema(result_df.schema).parquet(output_path)


def with_trigrams(texts: DataFrame) -> DataFrame:
    """Return the texts that share a trigram with the other side, staged with an ``id`` assigned in hash order.

    ``size`` is a text's trigram count. ``grams`` holds the ranks of those found on both sides, from rare to common.
    """
    numbered = number_rows(
        stage(texts.select("text", "is_target")), "id", [F.xxhash64("text"), "text"]
    )
    texts = stage(
        repartition_evenly(numbered, "id").withColumn(
            "grams", character_ngrams("text", GRAM_SIZE)
        )
    )
    text_grams = texts.selectExpr("id", "is_target", "size(grams) AS size", "grams")
    text_grams = text_grams.selectExpr(
        "id", "is_target", "size", "explode(grams) AS gram"
    )
    pair_counts = text_grams.groupBy("gram").agg(
        F.expr("double(count_if(is_target)) * count_if(NOT is_target) AS n_pairs")
    )
    ranks = number_rows(
        pair_counts.filter("n_pairs > 0"), "rank", ["n_pairs", "gram"]
    ).selectExpr("gram", "int(rank) rank")
    shared_grams = skew_join(
        text_grams.drop("is_target"), ranks, "gram", "inner", exploded=True
    )
    ranked = shared_grams.groupBy("id", "size").agg(
        F.sort_array(F.collect_list("rank")).alias("grams")
    )
    return stage(
        repartition_evenly(texts.drop("grams"), "id").join(ranked.hint("merge"), "id")
    )


def find_candidate_pairs(
    texts: DataFrame, trees: int, threshold: float | None = None
) -> DataFrame:
    """Pair each query ``id`` from :func:`with_trigrams` with the ``target_id`` of its adjacent targets in each LSH tree.

    Given a ``threshold``, keep only a query's best pair per grove, and only if its ``similarity`` meets the threshold.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grove_ids = batch["grove"].to_numpy()
            for grove_id in batch["grove"].unique().to_pylist():
                block = TextBlock(
                    pa.Table.from_batches([batch.filter(grove_ids == grove_id)])
                )
                candidates = block.neighbours(
                    min(_TREES_PER_GROVE, trees - grove_id * _TREES_PER_GROVE),
                    seed=grove_id,
                )
                yield from (
                    block.all_pairs(candidates)
                    if threshold is None
                    else block.best_pairs(candidates)
                )

    distribute_package(texts.sparkSession)
    grove_ids = F.explode(F.sequence(F.lit(0), F.lit((trees - 1) // _TREES_PER_GROVE)))
    minhash_prefix = {
        f"min_{index}": F.expr(
            f"array_min(transform(grams, gram -> hash(grove, {index}, gram)))"
        )
        for index in range(_GROVE_HASHES)
    }
    forest_df = texts.withColumn("bar", F.lit(threshold or 0.0)).select(
        *_BLOCK_COLUMNS, grove_ids.alias("grove")
    )
    forest_df = forest_df.withColumns(minhash_prefix)
    forest_df = forest_df.repartitionByRange(
        get_shuffle_partitions(texts.sparkSession), "grove", *minhash_prefix, "id"
    )
    forest_df = forest_df.sortWithinPartitions("grove", *minhash_prefix, "id").drop(
        *minhash_prefix
    )
    return forest_df.mapInArrow(
        generate_pairs, _PAIRS_SCHEMA if threshold is None else _MATCHES_SCHEMA
    )


def rivals(
    texts: DataFrame, thresholds: DataFrame, best_only: bool = False
) -> DataFrame:
    """Return the ``id`` and ``target_id`` of all exact-search candidate pairs, given a threshold (``bar``) per ``id``.

    With ``best_only``, keep only a query's best pair per block, if it meets the threshold. ``similarity`` counts
    trigrams starting at the one the pair was joined on, so the maximum for each query is exact.
    """

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TextBlock(pa.Table.from_batches(list(batches)))
        yield from (
            block.best_pairs(block.rivals())
            if best_only
            else block.all_pairs(block.rivals())
        )

    distribute_package(texts.sparkSession)
    blocks_df = _assign_blocks(
        _build_gram_suffixes(
            stage(
                repartition_evenly(
                    texts.join(thresholds, "id").select(*_BLOCK_COLUMNS), "id"
                )
            )
        )
    )
    return (
        repartition_evenly(blocks_df, "block")
        .groupBy("block")
        .applyInArrow(search_block, _MATCHES_SCHEMA if best_only else _PAIRS_SCHEMA)
    )


def _build_gram_suffixes(texts: DataFrame) -> DataFrame:
    """Build and stage one suffix of a text's ``grams`` for each ``gram`` that could be the first shared with a match.

    Targets are deduplicated by size and suffix, keeping the lowest id, so texts from one template collapse to one row.
    """
    # The epsilon prevents floating-point error from raising the required overlap by one trigram.
    texts = texts.withColumn(
        "n_tails", F.expr("int(size(grams) + 1 - greatest(ceil(bar * size - 1e-6), 1))")
    )
    suffixes = texts.filter("n_tails > 0").withColumn(
        "place", F.expr("explode(sequence(1, n_tails))")
    )
    suffixes = suffixes.withColumn(
        "grams", F.expr("slice(grams, place, size(grams))")
    ).select(*_BLOCK_COLUMNS)
    targets = suffixes.filter("is_target").groupBy("is_target", "size", "grams")
    targets = targets.agg(F.min("id").alias("id"), F.min("bar").alias("bar"))
    return stage(
        suffixes.filter("NOT is_target")
        .unionByName(targets)
        .withColumn("gram", F.col("grams")[0])
    )


def _assign_blocks(suffixes: DataFrame) -> DataFrame:
    """Add a ``block`` column so that every query and target suffix with the same ``gram`` share exactly one block.

    Small groups share a block. For a large group, both sides are split into chunks, with one block per chunk pair.
    """
    spark = suffixes.sparkSession
    max_grams = int(spark.conf.get(BLOCK_GRAMS_SETTING, str(DEFAULT_BLOCK_GRAMS)))
    side_predicates = {"seekers": "NOT is_target", "targets": "is_target"}
    size_exprs = [
        F.expr(f"sum(IF({predicate}, size(grams), 0)) AS {side}")
        for side, predicate in side_predicates.items()
    ]
    group_sizes = stage(suffixes.groupBy("gram").agg(*size_exprs))
    is_large = F.expr(f"seekers + targets > {max_grams // 2}")
    small_group_grams = (
        group_sizes.filter(~is_large).selectExpr("sum(seekers + targets)").first()[0]
        or 0
    )
    n_shared_blocks = max(
        math.ceil(2 * small_group_grams / max_grams),
        CHUNKS_PER_PARTITION * get_shuffle_partitions(spark),
    )
    chunk_counts = group_sizes.filter(is_large).selectExpr(
        "gram", *[f"ceil({side} / {max_grams}) AS {side}" for side in side_predicates]
    )

    suffixes = skew_join(suffixes, chunk_counts, "gram").filter(
        "seekers IS NULL OR least(seekers, targets) > 0"
    )
    suffixes = suffixes.withColumn(
        "across",
        F.expr("explode(sequence(0, ifnull(IF(is_target, seekers, targets), 1) - 1))"),
    )
    chunk_pair_index = "IF(is_target, across * targets + id % targets, id % seekers * targets + across)"
    return suffixes.selectExpr(
        *_BLOCK_COLUMNS,
        f"ifnull(shiftleft({chunk_pair_index} + 1, 32) + gram, gram % {n_shared_blocks}) AS block",
    )
