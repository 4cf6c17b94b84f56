"""Text scoring with a Brown class bigram model: P(word | previous) = P(class | previous class) P(word | class).

Each text is tokenized into ASCII-lowercased words plus an end token, which also serves as the first word's context.
Every training token has a count and a class assigned by exchange clustering, both stored in a vocabulary table that
grows with the corpus. Out-of-vocabulary (OOV) words are treated as singletons (words seen once) of unknown class.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millwright.llm.arrays import (
    count_per_segment,
    numpy_to_list,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from millwright.llm.batches import Columns, with_text_batch_columns
from millwright.llm.exchange import MIN_WORD_KEY, cluster_words
from millwright.llm.tallies import PairCounts
from millwright.llm.words import Words, count_words, lookup_word_indices
from millwright.operators.lookup import skew_join
from millwright.session import with_shuffle_cleanup
from millwright.workspace import (
    stage,
    stage_with_ids,
    new_staging_folder,
    staging_scope,
)

# The end token is represented as an empty byte string.
END_TOKEN = b""

# Maximum byte length of a word broadcast as text. With the frequency threshold, this bounds the broadcast size.
_MAX_BROADCAST_WORD_LENGTH = 32
_SPARK_HASH_SEED = 42
_NOT_BROADCAST = -1

_RARE_TOKEN_SCHEMA = "word: binary, place: int, before: int, after: int"
_PARTIAL_SCORES_SCHEMA = f"n_tokens long, n_known long, base_score double, score double, rare array<struct<{_RARE_TOKEN_SCHEMA}>>"


@dataclass(frozen=True)
class ClassModel:
    """A trained class bigram model.

    Attributes:
        vocabulary: The ``count`` and ``word_class`` of every ``word`` in the training data, including the end token.
        n_tokens, n_distinct: Total and distinct token counts in the training data.
        bigrams: Class bigram counts.
        unseen: The pseudo-count each class reserves for OOV words, equal to its number of singletons plus one.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    bigrams: np.ndarray
    unseen: np.ndarray

    def steps(self) -> np.ndarray:
        """Return P(word | previous) divided by the word's count, indexed by previous and current class.

        An extra final class represents OOV words. P(class | previous class) uses Witten-Bell smoothing towards the
        class unigram distribution.
        """
        totals = self.bigrams.sum(axis=1)
        n_successors = np.maximum(np.count_nonzero(self.bigrams, axis=1), 1)[:, None]
        probs = (self.bigrams + n_successors * (totals + 1) / (totals + 1).sum()) / (
            totals[:, None] + n_successors
        )
        memberships = np.vstack([np.eye(len(totals)), self.unseen / self.unseen.sum()])
        return memberships @ (probs / (totals + self.unseen)) @ memberships.T


def train_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    rounds: int = 6,
    *,
    broadcast_share: float = 2e-7,
    block_tokens: int = 10**6,
) -> ClassModel:
    """Train a class model by counting the tokens and bigrams in ``text`` and clustering the vocabulary.

    A null or empty text contributes one end token, and rows are not deduplicated. On a tie, a word keeps its current
    class if that is among the best, and otherwise moves to the lowest tied class. With empty input, all tokens are OOV.

    Args:
        docs: The training texts.
        n_classes: Number of word classes.
        rounds: Number of exchange clustering iterations. Each can reassign two thirds of the vocabulary.
        broadcast_share: Minimum relative frequency at which a word's class is broadcast instead of being sent to its
            neighbours. At most ``1 / broadcast_share`` words qualify. Does not affect the result.
        block_tokens: Approximate number of tokens covered by each task's words. Does not affect the result.
    """
    spark = docs.sparkSession
    staging_dir = new_staging_folder(docs.sparkSession)
    docs = with_shuffle_cleanup(docs.select("text"))
    with staging_scope(spark):
        end_counts = docs.agg(
            F.lit(END_TOKEN).alias("word"), F.count("*").alias("count")
        ).filter("count > 0")
        counts = stage(count_words(docs, _split).unionByName(end_counts))
        counts = counts.withColumn(
            "key", F.pmod(F.xxhash64("word"), MIN_WORD_KEY) + MIN_WORD_KEY
        )
        n_tokens, n_distinct = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        top_words = counts.orderBy(F.desc("count"), "key").limit(n_classes)
        frequent = (
            top_words.union(counts.filter(F.col("count") >= broadcast_share * n_tokens))
            .drop("word")
            .toArrow()
        )
        frequent = (
            frequent.sort_by([("count", "descending"), ("key", "ascending")])["key"]
            .unique()
            .to_numpy()
        )
        n_blocks = max(1, math.ceil(n_tokens / block_tokens))
        classes, bigrams = cluster_words(
            docs, _count_bigrams, frequent, n_blocks, n_classes, rounds
        )
        schema = stage(
            counts.join(classes.hint("merge"), "key").drop("key"), staging_dir
        ).schema

    vocabulary = spark.read.schema(schema).parquet(staging_dir)
    oov_counts = np.ones(n_classes)
    for class_id, n_singletons in (
        vocabulary.filter("count = 1").groupBy("word_class").count().collect()
    ):
        oov_counts[class_id] += n_singletons
    return ClassModel(vocabulary, n_tokens, n_distinct, bigrams, oov_counts)


def score_texts(
    docs: DataFrame, model: ClassModel, broadcast_share: float = 2e-7
) -> DataFrame:
    """Score each row of ``docs``, returning its ``doc_id`` (which may be null or duplicated) and these columns.

    - ``n_tokens`` and ``n_known``, the total and in-vocabulary token counts. A null text has only the end token;
    - ``score``, the model's log10 probability of the text, and the per-token ``perplexity``;
    - ``base_score``, the log10 probability under a baseline unigram model with add-0.5 smoothing.

    Words whose relative frequency in the training data is at least ``broadcast_share`` are broadcast (at most
    ``1 / broadcast_share`` words). The rest are looked up with a join. The threshold does not affect the result.
    """
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    frequent = model.vocabulary.filter(
        (F.col("count") >= broadcast_share * model.n_tokens) & is_short
    ).toArrow()
    log_probs = np.log10(model.steps())
    score_batch = partial(
        _score_broadcast_tokens,
        docs.sparkSession.sparkContext.broadcast(
            (frequent.combine_chunks(), log_probs)
        ),
    )
    partial_scores = stage_with_ids(
        with_text_batch_columns(
            docs.select("doc_id", "text"), score_batch, _PARTIAL_SCORES_SCHEMA
        ).drop("text")
    )

    rare_scores = _score_rare_tokens(
        partial_scores.select("id", F.inline("rare")), model.vocabulary, log_probs
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"rare_{name}")
        for name in ("n_known", "base_score", "score")
    }
    totals["base_score"] -= F.col("n_tokens") * float(
        np.log10(model.n_tokens + 0.5 * (model.n_distinct + 1))
    )
    scores = (
        partial_scores.drop("rare").join(rare_scores, "id", "left").withColumns(totals)
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return scores.select("doc_id", "n_tokens", *totals, perplexity.alias("perplexity"))


def _score_broadcast_tokens(
    shared: Broadcast[tuple[pa.Table, np.ndarray]], texts: pa.Array
) -> Columns:
    """Compute the score terms that involve only broadcast words, and list the remaining tokens in ``rare``."""
    frequent, log_probs = shared.value
    batch_vocab, ids, n_tokens = _tokens(texts)
    word_idx = lookup_word_indices(
        frequent["word"].combine_chunks().cast(batch_vocab.type), batch_vocab
    )
    entries = frequent.select(["count", "word_class"]).take(
        pa.array(word_idx, mask=word_idx < 0)
    )
    counts = entries["count"].fill_null(1).to_numpy()
    classes = entries["word_class"].fill_null(_NOT_BROADCAST).to_numpy()[ids]

    offsets = lengths_to_offsets(n_tokens)
    doc_idx = lengths_to_segment_ids(n_tokens)
    prev_classes = np.roll(classes, 1)
    next_classes = np.roll(classes, -1)
    next_classes[offsets[1:] - 1] = classes[offsets[:-1]]
    is_rare = classes == _NOT_BROADCAST
    rare = np.flatnonzero(is_rare)
    n_rare = count_per_segment(is_rare, offsets)
    rare_tokens = [
        batch_vocab.take(ids[rare]),
        rare - offsets[doc_idx[rare]],
        prev_classes[rare],
        next_classes[rare],
    ]
    rare_tokens = pa.StructArray.from_arrays(
        rare_tokens, ["word", "place", "before", "after"]
    )
    return {
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_rare,
        "base_score": np.bincount(
            doc_idx, (np.log10(counts + 0.5) * (word_idx >= 0))[ids]
        ),
        "score": np.bincount(
            doc_idx,
            np.log10(counts)[ids] + np.pad(log_probs, (0, 1))[prev_classes, classes],
        ),
        "rare": numpy_to_list(lengths_to_offsets(n_rare), rare_tokens),
    }


def _score_rare_tokens(
    tokens: DataFrame, vocabulary: DataFrame, log_probs: np.ndarray
) -> DataFrame:
    """Sum the rare tokens' score terms per text: counts, incoming transitions and transitions to broadcast words."""
    matrix = F.from_json(F.lit(json.dumps(log_probs.tolist())), "array<array<double>>")
    oov_class = len(log_probs) - 1
    end_class = (
        vocabulary.filter(F.col("word") == END_TOKEN)
        .agg(F.coalesce(F.max("word_class"), F.lit(oov_class)))
        .first()[0]
    )
    joined = skew_join(tokens, vocabulary, "word", exploded=True).fillna(
        {"word_class": oov_class}
    )
    # If the previous token is also rare, it is the previous row in the window. The first token follows the end token.
    lag_class = F.lag("word_class").over(Window.partitionBy("id").orderBy("place"))
    prev_class = F.when(F.col("place") == 0, end_class).when(
        F.col("before") == _NOT_BROADCAST, lag_class
    )
    incoming_score = matrix[prev_class.otherwise(F.col("before"))][F.col("word_class")]
    outgoing_score = F.zeroifnull(F.get(matrix[F.col("word_class")], "after"))
    return (
        joined.withColumn(
            "score",
            incoming_score + F.log10(F.coalesce("count", F.lit(1))) + outgoing_score,
        )
        .groupBy("id")
        .agg(
            F.count("count").alias("rare_n_known"),
            _deterministic_sum(F.log10(F.zeroifnull("count") + 0.5)).alias(
                "rare_base_score"
            ),
            _deterministic_sum(F.col("score")).alias("rare_score"),
        )
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum using fixed-point arithmetic so that the result does not depend on row order."""
    return F.sum(F.rint(values * 2.0**30).cast("long")) / 2.0**30


def _split(texts: pa.Array) -> Words:
    return Words(texts, lower=True)


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize a batch, returning its vocabulary, each token's vocabulary index and the token count per text."""
    words = _split(texts)
    batch_vocab = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    return (
        batch_vocab,
        np.insert(words.ids, words.offsets[1:], len(words.distinct)),
        words.counts + 1,
    )


def _count_bigrams(texts: pa.Array) -> tuple[np.ndarray, PairCounts]:
    """Return the distinct token hash keys and bigram counts. Words whose 61-bit keys collide share a class."""
    batch_vocab, ids, _ = _tokens(texts)
    token_bytes = batch_vocab.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh64_intdigest, token_bytes, repeat(_SPARK_HASH_SEED)), np.uint64
    )
    keys, key_idx = np.unique(
        (hashes % MIN_WORD_KEY + MIN_WORD_KEY).astype(np.int64), return_inverse=True
    )
    pairs, counts = np.unique(
        np.roll(key_idx[ids], 1) << 32 | key_idx[ids], return_counts=True
    )
    return keys, PairCounts(*np.divmod(pairs, 2**32), counts)
