"""A runtime Bloom filter that prunes a large table's non-matching rows at scan time, before a join's shuffle.

Spark only injects such a filter when the other side of the join has a selective predicate. A change batch has
none, even though it touches few of the stored table's keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets four bits in one 64-bit word, so a probe takes one lookup. The false positive rate is about 0.5%.
_BITS_PER_KEY, _KEYS_PER_WORD = 4, 4
# Cap the filter at 8 MB. Beyond four million keys the false positive rate rises, but there are no false negatives.
_MAX_FILTER_WORDS = 2**20


def bloom_might_contain(keys_df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Build a Bloom filter predicate that is true where ``key_cols`` match ``keys_df``, with rare false positives.

    The columns must have the same types on both sides, and matching is null-safe. ``keys_df`` is scanned eagerly,
    and again by every query that uses the filter.
    """
    key_hash = F.xxhash64(*key_cols)
    n_words = min(
        _MAX_FILTER_WORDS,
        keys_df.agg(F.approx_count_distinct(key_hash)).first()[0] // _KEYS_PER_WORD + 1,
    )
    word_index = (F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words).cast(
        "int"
    )
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ],
    )

    zero_words = keys_df.sparkSession.range(n_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(keys_df.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.get(bitset, word_index).bitwiseAND(mask) == mask
