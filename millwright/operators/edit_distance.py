"""Exact linking of texts within edit distance two, using blocking to avoid an all-pairs comparison.

Split the shorter of two matching texts into five segments. Two edits affect at most two segments, so the texts
are equal once those are masked. Each masking yields a blocking key, or bucket. Texts in a small bucket are
compared directly. In a large bucket only the masked segments can still differ, so the search recurses on them
until they are short enough to enumerate every two-edit variant. Texts that share a variant are all within two
edits of each other, so linking each to one representative connects them all.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, count, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.lookup import skew_join
from millwright.operators.skew import repartition_evenly
from millwright.workspace import stage

LARGE_BUCKET_THRESHOLD = 256

_MAX_EDITS = 2
_NUM_SEGMENTS = 5
_MAX_ENUMERATION_LENGTH = 12
_SHORT_TEXT_BYTES = 200

# Private-use characters are placeholders: one for an edit, and one per search level for text common to a bucket.
_EDIT_MARKER = 0xE000
_PRIVATE_USE = r"\p{Co}"

# Possible length differences of the two masked segments in the longer text, relative to the shorter one.
_LENGTH_DELTAS = ((0, 0), (1, 0), (2, 0), (0, 1), (0, 2), (1, 1), (1, -1), (-1, 1))

# Adjacent segments form one contiguous span, so it doesn't matter which of them takes the length difference.
_SEGMENT_PAIRS = [
    f"struct({i} AS i, {j} AS j, {delta_i} AS grow_i, {delta_j} AS grow_j)"
    for i, j in combinations(range(_NUM_SEGMENTS), 2)
    for delta_i, delta_j in _LENGTH_DELTAS
    if j > i + 1 or delta_j == 0
]

# Characters consumed from each of the two texts by a substitution, a deletion and an insertion.
_EDIT_WIDTHS = ((1, 1), (1, 0), (0, 1))


def link_similar_texts(
    texts: DataFrame, large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within edit distance two.

    Args:
        texts: Staged, distinct rows of ``id`` and ``text``. Texts must not contain private-use characters.
        large_bucket_threshold: The anchor count above which a bucket is searched recursively, not compared directly.
    """
    edge_dfs = []
    pending = texts.select(
        "id", "text", F.lit(0).alias("bucket"), F.col("text").alias("rest")
    )
    for level in count(1):
        entries = stage(
            repartition_evenly(pending, "id").withColumn(
                "entry", F.monotonically_increasing_id()
            )
        )
        members = stage(
            _extract_masked_segments(
                entries,
                _filter_candidate_buckets(_generate_blocking_keys(entries)),
                level,
            )
        )
        edge_dfs.append(
            _compare_with_anchors(
                members.filter(F.col("n_anchors") <= large_bucket_threshold)
            )
        )
        oversized = members.filter(F.col("n_anchors") > large_bucket_threshold).select(
            *pending.columns
        )
        if oversized.isEmpty():
            break
        oversized = stage(_trim_and_deduplicate_buckets(oversized))
        edge_dfs.append(
            _link_by_edit_variants(
                oversized.filter(
                    F.length("rest") <= _MAX_ENUMERATION_LENGTH + _MAX_EDITS
                )
            )
        )
        pending = oversized.filter(F.length("rest") > _MAX_ENUMERATION_LENGTH)
    return reduce(DataFrame.unionByName, edge_dfs)


def _generate_blocking_keys(texts: DataFrame) -> DataFrame:
    """Generate each text's buckets and masked segment bounds. An anchor is a text segmented by its own length."""
    texts = repartition_evenly(
        texts, "entry", n_rows=len(_SEGMENT_PAIRS) * texts.count()
    )
    unmasked = [
        _rest_substring("0", "start_i"),
        _rest_substring("end_i", "start_j"),
        _rest_substring("end_j", "size"),
    ]
    return (
        texts.selectExpr("*", "length(rest) AS size")
        .selectExpr("*", f"inline(array({', '.join(_SEGMENT_PAIRS)}))")
        .selectExpr("*", "size - grow_i - grow_j AS anchor_size")
        .selectExpr(
            "*",
            f"i * anchor_size DIV {_NUM_SEGMENTS} AS start_i",
            f"(i + 1) * anchor_size DIV {_NUM_SEGMENTS} + grow_i AS end_i",
            f"j * anchor_size DIV {_NUM_SEGMENTS} + grow_i AS start_j",
            f"(j + 1) * anchor_size DIV {_NUM_SEGMENTS} + grow_i + grow_j AS end_j",
        )
        .filter("anchor_size >= 0 AND start_i <= end_i AND start_j <= end_j")
        .select(
            *["entry", "id", "start_i", "end_i", "start_j", "end_j"],
            F.xxhash64("bucket", "anchor_size", "i", "j", *unmasked).alias("bucket"),
            F.expr("j > i + 1").alias("are_apart"),
            F.expr("grow_i = 0 AND grow_j = 0").alias("is_anchor"),
        )
    )


def _extract_masked_segments(
    texts: DataFrame, candidates: DataFrame, level: int
) -> DataFrame:
    """Join each candidate to its text and extract the masked segments as ``rest``.

    The text is joined late because few blocking keys survive filtering, and the others don't need it.
    """
    separator = F.when(F.col("are_apart"), chr(_EDIT_MARKER + level)).otherwise("")
    masked = F.concat(
        _rest_substring("start_i", "end_i"),
        separator,
        _rest_substring("start_j", "end_j"),
    ).alias("rest")
    joined = texts.drop("id", "bucket").join(candidates, "entry")
    return joined.select(
        "id", "text", "bucket", masked, "is_anchor", "n_anchors", "n_members"
    )


def _rest_substring(start: str, end: str) -> Column:
    return F.expr(f"substring(rest, {start} + 1, {end} - {start})")


def _filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain an anchor and at least one other text."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count_if("is_anchor").alias("n_anchors"),
        F.count("*").alias("n_members"),
        (F.min("id") < F.max("id")).alias("is_shared"),
    )
    candidate_buckets = stage(
        bucket_stats.filter("is_shared AND n_anchors > 0").drop("is_shared")
    )
    return skew_join(members, candidate_buckets, "bucket", "inner", exploded=True)


def _trim_and_deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, then deduplicate identical buckets.

    Many texts that differ in one place, such as a note with varying ticket numbers, fill several buckets at every
    level. Trimming reduces them to the differing span in one step, leaving a single bucket.
    """
    reversed_rest = F.reverse("rest")
    affix_lengths = _common_affix_lengths(
        F.min("rest"),
        F.max("rest"),
        F.min(reversed_rest),
        F.max(reversed_rest),
        F.min(F.length("rest")),
    )
    trimmed = skew_join(
        members,
        stage(members.groupBy("bucket").agg(affix_lengths.alias("margins"))),
        "bucket",
        "inner",
    )
    trimmed = stage(
        trimmed.withColumn(
            "rest",
            _trim_affixes(F.col("rest"), F.col("margins.front"), F.col("margins.back")),
        )
    )
    fingerprint = F.xxhash64(F.sum(F.xxhash64("id", "rest").cast("decimal(20)")))
    bucket_hashes = stage(trimmed.groupBy("bucket").agg(fingerprint.alias("content")))
    return (
        skew_join(trimmed, bucket_hashes, "bucket", "inner")
        .selectExpr("id", "text", "content AS bucket", "rest")
        .distinct()
    )


def _compare_with_anchors(members: DataFrame) -> DataFrame:
    """Link each member to the anchors in its bucket that are within two edits.

    Partitions are sized by pair count. The join is salted, since a bucket with few anchors can have many members.
    """
    n_pairs = members.agg(F.sum("n_anchors")).first()[0] or 0
    members = members.withColumn(
        "n_pieces", F.ceil(F.col("n_members") / LARGE_BUCKET_THRESHOLD)
    )
    probes = members.selectExpr(
        "bucket", "pmod(hash(id), n_pieces) AS piece", "id AS one", "text", "is_anchor"
    )
    anchors = members.filter("is_anchor").selectExpr(
        "bucket",
        "explode(sequence(0, n_pieces - 1)) AS piece",
        "id AS other",
        "text AS other_text",
    )
    probes, anchors = (
        repartition_evenly(side, "bucket", "piece", n_rows=n_pairs)
        for side in (probes, anchors)
    )
    pairs = probes.join(anchors.hint("merge"), ["bucket", "piece"])
    is_match = _within_max_edits(F.col("text"), F.col("other_text"))
    return pairs.filter(
        F.expr("IF(is_anchor, one < other, one != other)") & is_match
    ).select("one", "other")


def _link_by_edit_variants(members: DataFrame) -> DataFrame:
    """Link texts whose ``rest`` values become equal after substituting or inserting two edit markers."""
    n_variants = (
        members.selectExpr("sum(2 * (length(rest) + 1) * (length(rest) + 1))").first()[
            0
        ]
        or 0
    )
    members = repartition_evenly(members, "id", "bucket", n_rows=n_variants)
    variants = members.select("id", "bucket", "rest", F.lit(0).alias("place"))
    for _ in range(_MAX_EDITS):
        variants = (
            variants.withColumn(
                "place", F.expr("explode(sequence(place + 1, length(rest) + 1))")
            )
            .withColumn(
                "width",
                F.expr("explode(IF(place > length(rest), array(0), array(0, 1)))"),
            )
            .filter(~F.expr("substring(rest, place, width)").rlike(_PRIVATE_USE))
            .select(
                "id",
                "bucket",
                F.overlay("rest", F.lit(chr(_EDIT_MARKER)), "place", "width").alias(
                    "rest"
                ),
                "place",
            )
        )
    representatives = variants.groupBy("bucket", "rest").agg(
        F.min("id").alias("other"), F.max("id").alias("last")
    )
    shared_variants = stage(representatives.filter("other < last").drop("last"))
    return skew_join(
        variants, shared_variants, ["bucket", "rest"], "inner", exploded=True
    ).selectExpr("id AS one", "other")


def _within_max_edits(left: Column, right: Column) -> Column:
    """Check whether two texts are at most two edits apart.

    Spark's ``levenshtein`` is quadratic even with a threshold, so long texts have their common prefix and suffix
    stripped first. A long remainder needs an edit at each end, so everything between those edits must be equal.
    """

    def compare_if_short(a: Column, b: Column) -> Column:
        return F.when(
            F.octet_length(a) <= _SHORT_TEXT_BYTES, F.levenshtein(a, b, _MAX_EDITS) >= 0
        )

    def trim_pair(lengths: Column) -> Column:
        return F.array(
            *[
                _trim_affixes(text, lengths["front"], lengths["back"])
                for text in (left, right)
            ]
        )

    def compare_trimmed(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        interior_matches = [
            _trim_affixes(a, a_prefix_len, a_suffix_len)
            == _trim_affixes(b, b_prefix_len, b_suffix_len)
            for (a_prefix_len, b_prefix_len), (a_suffix_len, b_suffix_len) in product(
                _EDIT_WIDTHS, repeat=2
            )
        ]
        return compare_if_short(a, b).otherwise(reduce(or_, interior_matches))

    affix_lengths = _common_affix_lengths(
        left,
        right,
        F.reverse(left),
        F.reverse(right),
        F.least(F.length(left), F.length(right)),
    )
    return compare_if_short(left, right).otherwise(
        F.exists(F.transform(F.array(affix_lengths), trim_pair), compare_trimmed)
    )


def _common_affix_lengths(
    left: Column,
    right: Column,
    left_reversed: Column,
    right_reversed: Column,
    min_len: Column,
) -> Column:
    """Return the common prefix and suffix lengths as ``front`` and ``back``, without overlap in the shortest text."""
    prefix_len = _common_prefix_length(left, right, min_len)
    suffix_len = F.least(
        _common_prefix_length(left_reversed, right_reversed, min_len),
        min_len - prefix_len,
    )
    return F.struct(prefix_len.alias("front"), suffix_len.alias("back"))


def _common_prefix_length(left: Column, right: Column, limit: Column) -> Column:
    def bisect(acc: Column, step: Column) -> Column:
        next_len = acc + step
        return F.when(
            (next_len <= limit) & (F.left(left, next_len) == F.left(right, next_len)),
            next_len,
        ).otherwise(acc)

    return F.aggregate(
        F.expr("transform(sequence(30, 0), power -> shiftleft(1, power))"),
        F.lit(0),
        bisect,
    )


def _trim_affixes(
    text: Column, prefix_len: Column | int, suffix_len: Column | int
) -> Column:
    return F.substring(text, 1 + prefix_len, F.length(text) - prefix_len - suffix_len)
