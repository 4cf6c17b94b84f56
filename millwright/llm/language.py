"""Word-level language identification, with support for code-switched text.

A word's features are its prefixes, suffixes and character n-grams, and its entry in a lexicon built from the corpus. A
conditional random field (CRF) combines them with the low probability of a language switch between adjacent words.
Documents have only one label each, so training sequences are built by concatenating passages from different documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from millwright.llm.arrays import (
    count_per_segment,
    numpy_to_list,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_arrays,
    ragged_range,
    run_start_mask,
)
from millwright.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_groups,
    map_partitions,
    split_text_batches,
    slice_texts,
    with_batch_columns,
)
from millwright.llm.crf import ChainCRF, Examples, Features, train_crf
from millwright.llm.words import WordCache, Words, byte_class
from millwright.operators.sequencing import row_number, with_window_measures
from millwright.operators.skew import repartition_evenly
from millwright.workspace import stage, staging_scope

UNDETERMINED = "und"
LONGEST_GRAM, LONGEST_AFFIX = 3, 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# ASCII letters and all non-ASCII bytes. A run of these counts as a word if it contains a letter.
_WORD_BYTES = byte_class(rb"[A-Za-z\x80-\xFF]")
# A passage is 80 characters plus the rest of its last word, capped at 120 characters.
_PASSAGE = r"(?s).{1,80}\S{0,40}"
_PASSAGES_PER_SEQUENCE = 4
_FEATURE_BATCH_BYTES = 2**16
# Below this count, a training word's lexicon entry would leak its own label.
_MIN_LEXICON_COUNT = 3
# Entry values start above the Unicode code point range, so they are never hashed as a character.
_NO_LEXICON_ENTRY = 0x110000
_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier: the sorted ``languages`` and a CRF over their indices.

    The ``lexicon`` is a fixed-size hash table in which colliding words share an entry. Each entry encodes the language
    in which its words are most frequent, a confidence bucket, and the order of magnitude of their count.
    """

    languages: list[str]
    lexicon: np.ndarray
    crf: ChainCRF
    _memo: WordCache = field(
        default_factory=lambda: WordCache(16 * 2**20), repr=False, compare=False
    )

    def label(self, texts: pa.Array) -> Columns:
        """Compute the :func:`with_language_predictions` columns for a batch of texts."""
        words = _split(texts)
        is_word = _has_letter(words)
        lengths = count_per_segment(is_word, words.offsets)
        word_idx = np.flatnonzero(is_word)
        scores = self._memo.results(words.distinct, self._scores).flatten().to_numpy()
        scores = scores.reshape(-1, len(self.languages)).take(
            words.ids[word_idx], axis=0
        )
        marginals = self.crf.marginals(scores, lengths)
        text_idx = lengths_to_segment_ids(lengths)
        fractions = np.array(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals.T]
        ) / np.maximum(lengths, 1)
        names = np.array(self.languages, object)
        predicted = np.where(lengths > 0, names[fractions.argmax(axis=0)], UNDETERMINED)

        labels = marginals.argmax(axis=1)
        is_segment_start = run_start_mask(labels) | run_start_mask(text_idx)
        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                words.text_offsets[text_idx[is_segment_start]],
                words.starts[word_idx[is_segment_start]],
                words.ends[word_idx[np.roll(is_segment_start, -1)]],
            )
        )
        segments = [
            pa.array(start - text_start),
            pa.array(end - text_start),
            pa.array(names[labels[is_segment_start]], pa.string()),
        ]
        return {
            "lang_pred": predicted,
            "score": np.where(
                predicted == UNDETERMINED,
                0.0,
                fractions.max(axis=0).clip(0, 1).round(5),
            ),
            "segments": numpy_to_list(
                np.searchsorted(text_idx[is_segment_start], np.arange(len(texts) + 1)),
                pa.StructArray.from_arrays(segments, ["start", "end", "lang"]),
            ),
        }

    def _scores(self, distinct_words: pa.Array) -> pa.Array:
        scores = np.empty((len(distinct_words), len(self.languages)), np.float32)
        for chunk in slice_texts(distinct_words, _FEATURE_BATCH_BYTES):
            scores[chunk] = self.crf.scores(
                word_features(distinct_words[chunk], self.lexicon)
            )
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def train_language_model(
    docs: DataFrame, sample_rows: int = 2000, passes: int = 20, slot_bits: int = 20
) -> LanguageModel:
    """Train a model for any number of languages on the rows with a non-null ``lang`` and a letter in their ``text``.

    The lexicon counts every word in those rows, including duplicates. If there are no such rows, the model labels every
    text as undetermined.

    Args:
        docs: DataFrame with ``text`` and ``lang``. Other columns are ignored.
        sample_rows: Maximum number of rows used to fit the CRF, each with its full text. See
            :func:`sample_training_rows`. No other limit applies.
        passes: Maximum number of passes over the sample.
        slot_bits: The lexicon and the weights have ``2**slot_bits`` hash slots. Increase it for many languages.
    """
    spark = docs.sparkSession
    labelled = docs.select(_to_valid_utf8("text"), _to_valid_utf8("lang"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    with staging_scope(spark):
        counts = stage(_count_slots(labelled, 2**slot_bits))
        totals = dict(sorted(counts.groupBy("lang").agg(F.sum("count")).collect())) or {
            UNDETERMINED: 1
        }
        languages = list(totals)
        lexicon = _build_lexicon(counts, totals, 2**slot_bits)

        sample = stage(sample_training_rows(labelled, sample_rows))
        n_bytes = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        n_shards = math.ceil(8 * n_bytes / _batch_bytes(len(languages)))
        passage_cols = F.posexplode(
            F.regexp_extract_all("text", F.lit(_PASSAGE), 0)
        ).alias("place", "text")
        passages = sample.select("lang", "draw", passage_cols).withColumn(
            "draw", F.xxhash64("draw", "place")
        )
        shards = repartition_evenly(
            passages.withColumn("shard", F.pmod("draw", n_shards)), "shard"
        )
        build_sequences = partial(
            _build_training_sequences, languages, spark.sparkContext.broadcast(lexicon)
        )
        examples = stage(map_groups(shards, "shard", build_sequences, "arrays binary"))
        return LanguageModel(
            languages,
            lexicon,
            train_crf(examples, len(lexicon), len(languages), passes),
        )


def sample_training_rows(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows of ``lang`` and ``text``, with each row's hash as ``draw``.

    Rows are selected round-robin across languages in ascending hash order, so rare languages are downsampled last.
    """
    hashed = labelled.select("lang", "text", F.xxhash64("lang", "text").alias("draw"))
    ranked = with_window_measures(
        stage(hashed.drop("text").distinct()), ["lang"], ["draw"], turn=row_number()
    )
    sampled_hashes = stage(
        ranked.orderBy("turn", "draw").limit(max_rows).select("draw")
    )
    return hashed.join(sampled_hashes, "draw", "left_semi").distinct()


def with_language_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language predictions based only on each row's full ``text``. Existing columns with these names are replaced.

    - ``lang_pred``: the language with the highest expected word count, with ties broken by sort order.
    - ``score``: the expected fraction of words in that language.
    - ``segments``: half-open code point ranges of consecutive words with the same most likely ``lang``.

    A text that is null or has no letters is labelled ``und``, with score 0 and no segments. Invalid UTF-8 bytes are
    read as the replacement character.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    batch_bytes = _batch_bytes(len(model.languages))

    def predict(texts: pa.Array) -> Iterator[Columns]:
        return (
            model_bc.value.label(texts[chunk])
            for chunk in slice_texts(texts, batch_bytes)
        )

    return with_batch_columns(docs, _to_valid_utf8("text"), predict, _PREDICTION_SCHEMA)


def word_features(words: pa.Array, lexicon: np.ndarray) -> Features:
    """Return the hashed feature slots for the affixes, n-grams and lexicon entry of each of the distinct ``words``."""
    padded = (
        " "
        + "  ".join(word.decode() for word in words.to_numpy(zero_copy_only=False))
        + " "
    )
    characters = np.frombuffer(padded.encode("utf-32-le"), "<u4")[
        : None if len(words) else 0
    ]
    spaces = np.flatnonzero(characters == ord(" "))
    starts = spaces[0::2]
    sizes = spaces[1::2] + 1 - spaces[0::2]
    remaining = np.repeat(starts + sizes, sizes) - np.arange(len(characters))
    is_word_start = (characters == ord(" ")) & (remaining > 1)

    # One row per character: the lexicon entry of the word starting there, then one n-gram per length.
    slots = np.zeros((len(characters), LONGEST_AFFIX + 2), np.int32)
    mask = np.zeros(slots.shape, bool)
    shift = np.uint64(65 - len(lexicon).bit_length())
    entries = lexicon[_lexicon_slots(words, len(lexicon))].astype(np.uint64)
    slots[starts, 0], mask[:, 0] = entries * HASH_MULTIPLIER >> shift, is_word_start
    hashes = np.zeros(len(characters), np.uint64)
    for length in range(1, LONGEST_AFFIX + 2):
        hashes = (hashes ^ np.roll(characters, 1 - length)) * HASH_MULTIPLIER
        slots[:, length] = hashes >> shift
        # An n-gram that includes the word's leading or trailing space is an affix.
        mask[:, length] = (remaining >= length) & (
            (length <= LONGEST_GRAM) | is_word_start | (remaining == length)
        )
    return (
        lengths_to_offsets(mask.sum(axis=1))[np.append(starts, len(characters))],
        slots[mask],
    )


def _count_slots(labelled: DataFrame, n_slots: int) -> DataFrame:
    """Return the word ``count`` per ``lang`` and lexicon ``slot``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = _split(batch["text"])
            labels = batch["lang"].dictionary_encode()
            word_labels = np.repeat(
                labels.indices.to_numpy().astype(np.int64), words.counts
            )
            keys = (
                word_labels * n_slots
                + _lexicon_slots(words.distinct, n_slots)[words.ids]
            )
            keys, counts = np.unique(keys, return_counts=True)
            yield {
                "lang": labels.dictionary.take(keys // n_slots),
                "slot": keys % n_slots,
                "count": counts,
            }

    partial_counts = map_partitions(
        labelled, count_partition, "lang string, slot int, count long"
    )
    return partial_counts.groupBy("slot", "lang").agg(F.sum("count").alias("count"))


def _build_lexicon(
    counts: DataFrame, totals: dict[str, int], n_slots: int
) -> np.ndarray:
    lang_idx = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    rates = counts.withColumn("number", lang_idx).withColumn(
        "rate",
        F.col("count") / F.lit(list(map(float, totals.values())))[F.col("number")],
    )
    top_lang = F.max_by("number", F.struct("rate", -F.col("number")))
    confidence = F.width_bucket(
        F.max("rate") / F.sum("rate"), F.lit(0.55), F.lit(0.99), 2
    )
    magnitude = F.least(F.floor(F.log10(F.sum("count"))), F.lit(7))
    entry = _NO_LEXICON_ENTRY + 1 + (top_lang * 4 + confidence) * 8 + magnitude
    entries = rates.groupBy("slot").agg(
        F.when(F.sum("count") >= _MIN_LEXICON_COUNT, entry).cast("int").alias("entry")
    )
    entries = entries.dropna().toArrow()
    lexicon = np.full(n_slots, _NO_LEXICON_ENTRY, np.int32)
    lexicon[entries["slot"].to_numpy()] = entries["entry"].to_numpy()
    return lexicon


def _lexicon_slots(words: pa.Array, n_slots: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )
    return (hashes % np.uint64(n_slots)).astype(np.int64)


def _build_training_sequences(
    languages: list[str],
    lexicon: Broadcast[np.ndarray],
    passages: Mapping[str, pa.Array],
) -> Columns:
    """Sort a shard's passages by hash and concatenate every ``_PASSAGES_PER_SEQUENCE`` into one training sequence."""
    order = np.argsort(passages["draw"].to_numpy())
    words = _split(passages["text"].take(order))
    is_word = _has_letter(words)
    n_words = count_per_segment(is_word, words.offsets)
    labels = np.repeat(
        pc.index_in(passages["lang"], value_set=pa.array(languages)).to_numpy()[order],
        n_words,
    )
    lengths = np.add.reduceat(n_words, np.arange(0, len(order), _PASSAGES_PER_SEQUENCE))
    examples = Examples(
        *word_features(words.distinct, lexicon.value),
        words.ids[is_word],
        labels,
        lengths,
    )
    return {"arrays": [pack_arrays(*examples)]}


def _batch_bytes(n_languages: int) -> int:
    """Return the batch size in bytes, smaller for more languages as each word needs several values per language."""
    return BATCH_BYTES * 4 // max(4, n_languages)


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def _split(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), _WORD_BYTES)


def _has_letter(words: Words) -> np.ndarray:
    strings = words.distinct.view(pa.large_string())
    return pc.match_substring_regex(strings, r"\pL").to_numpy(zero_copy_only=False)[
        words.ids
    ]
