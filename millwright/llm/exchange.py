"""Exchange clustering: reassign words between classes to increase the likelihood of a class bigram model.

Uses the objective of Brown et al. (1992) and the exchange algorithm of Martin, Liermann and Ney (1998). As in
Uszkoreit and Brants (2008), tasks evaluate moves in parallel and only part of the vocabulary moves in each round.

Every word, however rare, is partitioned into a block that stores its neighbours and reassigns it, which requires the
neighbours' classes. The classes of a bounded number of *common* words are broadcast. Every other word sends its class
to its neighbours' blocks, so the unbounded set of rare neighbours of a frequent word arrives pre-aggregated by class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import lengths_to_offsets, pack_arrays, unpack_arrays
from millwright.llm.batches import (
    Columns,
    map_groups,
    map_partitions,
    split_text_batches,
)
from millwright.llm.tallies import (
    PACKED_SCHEMA,
    BucketPartitioner,
    PairCounts,
    unpack_pair_counts,
)
from millwright.llm.words import lookup_word_indices
from millwright.operators.skew import get_shuffle_partitions
from millwright.workspace import DisposableFolder, stage_bucketed

# Word keys range from this value up to twice it. Common words are encoded by rank instead, which takes fewer bytes.
MIN_WORD_KEY = 2**61

_CELLS_PER_BATCH = 2**17
_MIN_GAIN = 1e-9

Rows = Mapping[str, pa.Array]


@dataclass(frozen=True)
class _ClusteringState:
    """State broadcast to every block before a round: the common words' classes and the class bigram counts."""

    common_classes: np.ndarray
    bigrams: np.ndarray


@dataclass(frozen=True, eq=False)
class _RoundResult:
    """The output of a round: the messages between blocks (``news``), their staging folder, and the resulting state."""

    news: DataFrame
    folder: DisposableFolder
    standing: _ClusteringState


def cluster_words(
    docs: DataFrame,
    count_bigrams: Callable[[pa.Array], tuple[np.ndarray, PairCounts]],
    common: np.ndarray,
    n_blocks: int,
    n_classes: int,
    n_rounds: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return each word's ``key`` and ``word_class``, and the class bigram counts, from the highest-likelihood round.

    The most frequent words each start in their own class, and the rest in class ``key % n_classes``. Each word skips
    one round in three. It moves only for a positive gain, with ties broken by lowest class. A word that accounts for
    most of its class stays put, though the other members may leave, because two such words would degrade a class by
    both moving into it. The result depends on tables staged in the current scope, where only the latest and the best
    round are retained.

    Args:
        docs: DataFrame with a ``text`` column.
        count_bigrams: Maps a batch of texts to its distinct word keys and the counts of index pairs into those keys.
        common: Keys of the most frequent words, by descending frequency. Passing more than one per class does not
            affect the result.
        n_blocks: Number of blocks to partition the words into. Does not affect the result.
        n_classes: Number of classes.
        n_rounds: Number of rounds.
    """
    sc = docs.sparkSession.sparkContext
    partitioner = BucketPartitioner(n_blocks)
    common_bc = sc.broadcast(common)
    n_buckets = min(n_blocks, get_shuffle_partitions(docs.sparkSession))
    blocks = stage_bucketed(
        _blocks(docs, count_bigrams, common_bc, partitioner), "bucket", n_buckets
    )

    def finalize_round(outgoing: DataFrame) -> _RoundResult:
        folder = DisposableFolder(docs.sparkSession)
        messages = stage_bucketed(
            partitioner.deliver(outgoing), "bucket", n_buckets, folder.path
        )
        classes = (
            _extract_word_classes(messages, n_classes, common_bc, only_common=True)
            .toArrow()
            .sort_by("code")["word_class"]
            .to_numpy()
        )
        state_bc = sc.broadcast(
            _ClusteringState(classes, np.zeros((n_classes, n_classes)))
        )
        cells = map_groups(
            blocks,
            "bucket",
            partial(_count_class_bigrams, state_bc),
            "cell int, count long",
            beside=messages,
        )
        cells = cells.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        bigrams = np.zeros(n_classes**2)
        bigrams[cells["cell"].to_numpy()] = cells["count"].to_numpy()
        return _RoundResult(
            messages,
            folder,
            _ClusteringState(classes, bigrams.reshape(n_classes, n_classes)),
        )

    best = latest = finalize_round(
        map_groups(
            blocks,
            "bucket",
            partial(_initialize_block, partitioner, common_bc, n_classes),
            PACKED_SCHEMA,
        )
    )
    for round_idx in range(n_rounds):
        reassign = partial(
            _reassign_words,
            partitioner,
            common_bc,
            sc.broadcast(latest.standing),
            round_idx,
        )
        previous = {best, latest}
        latest = finalize_round(
            map_groups(blocks, "bucket", reassign, PACKED_SCHEMA, beside=latest.news)
        )
        best = max(
            best, latest, key=lambda result: log_likelihood(result.standing.bigrams)
        )
        for superseded in previous - {best}:
            superseded.folder.remove()
    return (
        _extract_word_classes(best.news, n_classes, common_bc, only_common=False).drop(
            "code"
        ),
        best.standing.bigrams,
    )


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return float(
        _xlogx_delta(0, bigrams).sum() - 2 * _xlogx_delta(0, bigrams.sum(axis=1)).sum()
    )


def move_gains(
    bigrams: np.ndarray,
    current_classes: np.ndarray,
    contexts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return, for each word and class, the :func:`log_likelihood` gain from moving only that word to that class.

    Args:
        bigrams: Class bigram counts.
        current_classes: Current class of each word.
        contexts: Counts of other words following (side 0) and preceding (side 1) each word, by side, class and word.
        self_loops: Number of times each word follows itself.
    """
    n_classes = len(bigrams)
    words = np.arange(len(current_classes))
    by_word = np.moveaxis(contexts, 2, 0)
    word_idx, row_idx = np.divmod(np.flatnonzero(by_word != 0), 2 * n_classes)
    sides, neighbour_classes = np.divmod(row_idx, n_classes)
    added = by_word[word_idx, sides, neighbour_classes]
    counts = np.vstack([bigrams.T, bigrams])
    word_counts = (
        np.bincount(word_idx, added * (sides == 0), len(current_classes)) + self_loops
    )
    gains = _off_diagonal_gains(
        counts, row_idx, added, np.bincount(word_idx, minlength=len(current_classes))
    )

    # The gains so far add each word to a class without removing it from its current one. Only the cells between its
    # current class and its neighbours' classes need correcting: the word adds to them again if it stays, or from the
    # opposite side if it moves to a neighbour's class.
    off_diagonal = np.flatnonzero(neighbour_classes != current_classes[word_idx])
    word_idx = word_idx[off_diagonal]
    sides = sides[off_diagonal]
    neighbour_classes = neighbour_classes[off_diagonal]
    added = added[off_diagonal]
    cell_counts = counts[row_idx[off_diagonal], current_classes[word_idx]]
    added_back = by_word[word_idx, 1 - sides, current_classes[word_idx]]
    gains[words, current_classes] = np.bincount(
        word_idx, _xlogx_delta(cell_counts - added, added), len(current_classes)
    )
    np.add.at(
        gains.ravel(),
        word_idx * n_classes + neighbour_classes,
        _xlogx_delta(cell_counts - added, added_back)
        - _xlogx_delta(cell_counts, added_back),
    )

    diagonal_added = by_word[:, 0] + by_word[:, 1] + self_loops[:, None]
    word_idx, classes = np.divmod(np.flatnonzero(diagonal_added != 0), n_classes)
    added = diagonal_added[word_idx, classes]
    gains[word_idx, classes] += _xlogx_delta(
        bigrams.diagonal()[classes] - added * (current_classes[word_idx] == classes),
        added,
    )

    gains -= 2 * _class_count_gains(bigrams.sum(axis=1), word_counts, current_classes)
    gains -= gains[words, current_classes, None]
    return gains


def _off_diagonal_gains(
    counts: np.ndarray, row_idx: np.ndarray, added: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the off-diagonal :func:`_xlogx_delta`, per word and class, over the rows of ``counts`` the word adds to.

    ``lengths`` gives each word's number of consecutive entries. Most entries add 1 or 2, so the logarithms are
    computed once per distinct row and increment.
    """
    encoded = pa.array(
        added.astype(np.int64) * len(counts) + row_idx
    ).dictionary_encode()
    increments, rows = np.divmod(encoded.dictionary.to_numpy(), len(counts))
    deltas = _xlogx_delta(counts[rows], increments[:, None])
    deltas[np.arange(len(deltas)), rows % counts.shape[1]] = 0

    # Sort by descending run length so that the words with an i-th entry always form a prefix.
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    delta_idx = encoded.indices.to_numpy()
    sums = np.zeros((len(lengths), counts.shape[1]))
    for i, n_words in enumerate(len(lengths) - np.bincount(lengths).cumsum()[:-1]):
        sums[:n_words] += deltas.take(delta_idx[starts[:n_words] + i], axis=0)
    return sums.take(np.argsort(order), axis=0)


def _class_count_gains(
    class_counts: np.ndarray, added: np.ndarray, current_classes: np.ndarray
) -> np.ndarray:
    """Return the :func:`_xlogx_delta` of adding each word to each class count, after removing it from its own class."""
    increments, inverse = np.unique(added, return_inverse=True)
    deltas = _xlogx_delta(class_counts, increments[:, None])[inverse]
    deltas[np.arange(len(current_classes)), current_classes] = _xlogx_delta(
        class_counts[current_classes] - added, added
    )
    return deltas


def _xlogx_delta(counts: np.ndarray | int, added: np.ndarray) -> np.ndarray:
    """Return the increase in ``x log x``, in a form that is numerically stable for small additions to large counts."""
    return added * np.log(np.maximum(counts + added, 1)) + counts * np.log1p(
        added / np.maximum(counts, 1)
    )


def _blocks(
    docs: DataFrame,
    count_bigrams: Callable,
    common: Broadcast[np.ndarray],
    dealer: BucketPartitioner,
) -> DataFrame:
    """Build one row per block.

    Bigrams are aggregated by pair, which avoids skew from frequent words, and then sent to the blocks of both words.
    """
    pair_partitioner = BucketPartitioner(dealer.n_buckets, by_pair=True)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            keys, pairs = count_bigrams(batch["text"])
            ranks = lookup_word_indices(pa.array(common.value), pa.array(keys))
            codes = np.where(ranks < 0, keys, ranks)
            yield pair_partitioner.pack(
                PairCounts(codes[pairs.firsts], codes[pairs.seconds], pairs.counts)
            )

    def build_edges(rows: Rows) -> Columns:
        firsts, seconds, counts = PairCounts.unpacked(rows).summed()
        edges = PairCounts.joined(
            [
                PairCounts(firsts, 2 * seconds, counts),
                PairCounts(seconds, 2 * firsts + 1, counts),
            ]
        )
        is_common_to_rare = (edges.firsts < MIN_WORD_KEY) & (
            edges.seconds >= 2 * MIN_WORD_KEY
        )
        # A zero-count self-loop keeps a common word in its block even if all its neighbours are rare.
        receivers = np.unique(edges.firsts[is_common_to_rare])
        return dealer.pack(
            PairCounts.joined(
                [
                    edges.take(~is_common_to_rare),
                    PairCounts(receivers, 2 * receivers, 0 * receivers),
                ]
            )
        )

    def pack_block(rows: Rows) -> Columns:
        return {
            "bucket": rows["bucket"][:1],
            "arrays": [_WordBlock.pack(PairCounts.unpacked(rows))],
        }

    pairs = pair_partitioner.deliver(
        map_partitions(
            docs.select(F.col("text").cast("string")), count_pairs, PACKED_SCHEMA
        )
    )
    edges = dealer.deliver(map_groups(pairs, "bucket", build_edges, PACKED_SCHEMA))
    return map_groups(edges, "bucket", pack_block, "bucket int, arrays binary")


class _WordBlock:
    """A block's sorted word codes (``words``), their self-loop counts (``doubled``), and their edges to other words.

    An edge holds the source word's index, ``2 * neighbour_code + side``, and a count. ``known`` edges point to a common
    word and are sorted by source. ``told`` edges have a rare source. Both are slices of one stored edge list.

    A round's messages (``news``) are keyed by word. Each either counts the word's neighbours of one class on side 0 or
    1, encoded as ``side * n_classes + class``, or carries the word's own class, encoded as side 2.
    """

    def __init__(self, row: Rows) -> None:
        self.words, self.doubled, (rare_source_start, n_known), *edges = unpack_arrays(
            row["arrays"][0]
        )
        self.known, self.told = (
            PairCounts(*edges).take(span)
            for span in (slice(n_known), slice(rare_source_start, None))
        )

    @staticmethod
    def pack(edges: PairCounts) -> bytes:
        """Serialize a block from its edges, whose sources are still word codes rather than indices."""
        codes = pa.array(edges.firsts).dictionary_encode()
        words, inverse = np.unique(codes.dictionary.to_numpy(), return_inverse=True)
        sources = inverse[codes.indices.to_numpy()]
        is_loop = edges.seconds >> 1 == edges.firsts
        self_loops = (
            np.bincount(sources[is_loop], edges.counts[is_loop], len(words)) / 2
        )
        has_rare_target = edges.seconds >= 2 * MIN_WORD_KEY
        order = np.flatnonzero(~is_loop)
        order = order[np.argsort((sources + has_rare_target * len(words))[order])]
        bounds = np.count_nonzero(
            np.stack([edges.firsts < MIN_WORD_KEY, ~has_rare_target]) & ~is_loop, axis=1
        )
        return pack_arrays(
            words,
            self_loops,
            bounds,
            *edges._replace(firsts=sources.astype(np.int32)).take(order),
        )

    def news(self, classes: np.ndarray, n_classes: int) -> PairCounts:
        """Build the outgoing messages for the given ``classes`` of this block's words."""
        sources, encoded_targets, counts = self.told
        contexts = (1 - (encoded_targets & 1)) * n_classes + classes[sources]
        assignments = PairCounts(
            self.words, 2 * n_classes + classes, np.zeros_like(self.words)
        )
        return PairCounts.joined(
            [PairCounts(encoded_targets >> 1, contexts, counts).summed(), assignments]
        )

    def hear(
        self, rows: Rows, standing: _ClusteringState
    ) -> tuple[np.ndarray, PairCounts, PairCounts]:
        """Decode messages and return the classes and the common- and rare-neighbour contexts, by local word index."""
        messages = PairCounts.unpacked(rows)
        n_classes = len(standing.bigrams)
        messages = messages._replace(
            firsts=pc.index_in(
                messages.firsts, value_set=pa.array(self.words)
            ).to_numpy()
        )
        is_assignment = messages.seconds >= 2 * n_classes
        classes = np.empty(len(self.words), np.int64)
        classes[messages.firsts[is_assignment]] = (
            messages.seconds[is_assignment] - 2 * n_classes
        )

        encoded_targets = self.known.seconds
        contexts = (encoded_targets & 1) * n_classes + standing.common_classes.take(
            encoded_targets >> 1
        )
        return (
            classes,
            self.known._replace(seconds=contexts),
            messages.take(~is_assignment),
        )


def _initialize_block(
    dealer: BucketPartitioner, common: Broadcast[np.ndarray], n_classes: int, row: Rows
) -> Columns:
    block = _WordBlock(row)
    classes = np.where(
        block.words < n_classes,
        block.words,
        _codes_to_keys(block.words, common.value) % n_classes,
    )
    return dealer.pack(block.news(classes, n_classes))


def _count_class_bigrams(
    standing: Broadcast[_ClusteringState], row: Rows, news: Rows
) -> Columns:
    block = _WordBlock(row)
    n_classes = len(standing.value.bigrams)
    classes, *contexts = block.hear(news, standing.value)
    row_offsets = classes * 2 * n_classes
    size = 2 * n_classes**2
    sums = sum(
        np.bincount(row_offsets.take(sources) + context_ids, counts, size)
        for sources, context_ids, counts in contexts
    )
    sums = sums.reshape(n_classes, 2, n_classes)[:, 0] + np.diag(
        np.bincount(classes, block.doubled, n_classes)
    )
    sums = sums.ravel().astype(np.int64)
    return {"cell": np.flatnonzero(sums), "count": sums[sums > 0]}


def _reassign_words(
    dealer: BucketPartitioner,
    common: Broadcast[np.ndarray],
    standing: Broadcast[_ClusteringState],
    turn: int,
    row: Rows,
    news: Rows,
) -> Columns:
    block = _WordBlock(row)
    bigrams = standing.value.bigrams
    classes, common_contexts, rare_contexts = block.hear(news, standing.value)
    n_classes = len(bigrams)
    batch_size = max(1, _CELLS_PER_BATCH // len(bigrams))
    is_active = (
        (_codes_to_keys(block.words, common.value) // n_classes >> turn // 3 % 16 * 2)
        + turn
    ) % 3 != 0
    contexts = [common_contexts, rare_contexts.take(np.argsort(rare_contexts.firsts))]
    for start in range(0, len(classes), batch_size):
        bounds = np.array([start, start + batch_size], np.int32)
        sources, context_ids, counts = PairCounts.joined(
            part.take(slice(*part.firsts.searchsorted(bounds))) for part in contexts
        )
        dense = np.bincount(
            (sources - start) * (2 * n_classes) + context_ids,
            counts,
            batch_size * 2 * n_classes,
        )
        words = start + np.flatnonzero(is_active[slice(*bounds)])
        dense = np.moveaxis(
            dense.reshape(batch_size, 2, n_classes)[words - start], 0, 2
        )
        gains = move_gains(bigrams, classes[words], dense, block.doubled[words])
        is_minority = (
            2 * (dense[0].sum(axis=0) + block.doubled[words])
            <= bigrams.sum(axis=1)[classes[words]]
        )
        classes[words] = np.where(
            is_minority & (gains.max(axis=1) > _MIN_GAIN),
            gains.argmax(axis=1),
            classes[words],
        )
    return dealer.pack(block.news(classes, n_classes))


def _extract_word_classes(
    news: DataFrame, n_classes: int, common: Broadcast[np.ndarray], only_common: bool
) -> DataFrame:
    """Extract each word's ``code``, ``key`` and ``word_class`` from the messages in ``news``."""

    def extract_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for messages in unpack_pair_counts(batches):
            assignments = messages.take(
                (messages.seconds >= 2 * n_classes)
                & (messages.firsts < MIN_WORD_KEY if only_common else True)
            )
            yield {
                "code": assignments.firsts,
                "key": _codes_to_keys(assignments.firsts, common.value),
                "word_class": assignments.seconds % n_classes,
            }

    return map_partitions(
        news, extract_assignments, "code long, key long, word_class int"
    )


def _codes_to_keys(codes: np.ndarray, common: np.ndarray) -> np.ndarray:
    keys, is_rank = codes.copy(), codes < MIN_WORD_KEY
    keys[is_rank] = common[codes[is_rank]]
    return keys
