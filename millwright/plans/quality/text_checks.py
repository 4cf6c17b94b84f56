"""Diagnostics for unmatched purchase texts and gaps in the vocabularies."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions import normalization
from millwright.functions.dates import month_of
from millwright.functions.terms import find_first_term, split_tokens
from millwright.functions.text import is_word
from millwright.operators.grouping import top_per_group
from millwright.operators.lookup import skew_join
from millwright.operators.projection import create_constant_table
from millwright.plans.purchases.texts import (
    ITEM,
    KINDS,
    TEXT_COLUMNS,
    normalize_and_tag,
    per_kind,
    read_tagged_texts,
    read_labels,
    read_lines,
    unpivot_texts,
    build_vocabulary_table,
    filter_lines_with_text,
    with_item_term,
)
from millwright.sources.store import Location
from millwright.workspace import stage

# Ways a token can nearly match a term, in priority order. The first that applies is reported.
NEAR_MISS_TYPES = ("plural", "cut_off", "typo")
MIN_NEAR_MISS_LENGTH = 4
MIN_CANDIDATE_LENGTH = 3

# Matches any single character. Never appears in normalized text.
_WILDCARD = "?"


def text_discard_causes(spark: SparkSession, source: Location) -> DataFrame:
    """Count the distinct text pairs and lines that are kept, or discarded by each cleaning rule, per text kind."""
    pair_counts = (
        filter_lines_with_text(read_lines(spark, source, *TEXT_COLUMNS))
        .groupBy(*TEXT_COLUMNS)
        .count()
    )
    texts = (
        unpivot_texts(pair_counts)
        .groupBy("kind", "raw_text")
        .agg(F.count("*").alias("n_pairs"), F.sum("count").alias("n_lines"))
        .withColumn("lowered", normalization.lowercase_and_strip("raw_text"))
        .withColumn("bare", normalization.remove_references("lowered"))
        .withColumn("words", normalization.simplify_text("bare"))
    )
    outcome = (
        F.when(F.col("raw_text").isNull(), "missing")
        .when(F.col("lowered").rlike(normalization.PART_NUMBER), "part_number")
        .when(F.col("bare").rlike(normalization.BARE_NUMBER), "bare_number")
        .when(F.col("words").rlike(normalization.TOO_SHORT), "too_short")
        .when(F.col("words").rlike(normalization.TWO_LETTERS), "two_letters")
        .when(
            per_kind(lambda kind: find_first_term("words", kind.terms)).isNull(),
            "no_term",
        )
        .otherwise("kept")
    )
    return texts.groupBy("kind", outcome.alias("outcome")).agg(
        F.sum("n_pairs").alias("n_pairs"), F.sum("n_lines").alias("n_lines")
    )


def unmatched_token_ranking(
    spark: SparkSession, source: Location, top: int = 200
) -> DataFrame:
    """Rank the ``top`` words per kind by how many unmatched lines they would match if added to the vocabulary."""
    word_counts = _count_unmatched_words(
        read_tagged_texts(spark, source), MIN_CANDIDATE_LENGTH
    )
    return top_per_group(
        word_counts, ["kind"], [F.desc("n_lines"), "token"], top, "token_rank"
    )


def emerging_purchase_words(
    spark: SparkSession, source: Location, false_alarms: float = 0.05
) -> DataFrame:
    """Detect new words in unmatched texts: frequent since their ``first_month`` and absent before it.

    Frequency is measured in requests, because the lines of a request (same order and time) mostly share their text.
    ``expected_before`` is the expected number of earlier requests containing the word at a constant rate. A word is
    reported if the probability of all its requests occurring this late passes a Bonferroni-corrected threshold:
    ``false_alarms`` is the expected number of false positives across all tested words in data with no trend.
    """
    request_keys = ["numero_otm", "requested_at"]
    lines = read_lines(spark, source, *request_keys, *TEXT_COLUMNS).filter(
        "requested_at IS NOT NULL"
    )
    unmatched = normalize_and_tag(
        unpivot_texts(lines).groupBy("kind", "raw_text", *request_keys).count()
    ).filter("term IS NULL")
    unmatched = stage(
        unmatched.withColumn("first_month", month_of("requested_at")).drop("raw_text")
    )
    n_requests = F.count_distinct(F.struct(*request_keys)).alias("n_requests")
    # Each window partition has one row per month.
    month_window = Window.partitionBy("kind").orderBy("first_month")
    n_before = (
        F.sum("n_requests")
        .over(month_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before")
    )
    n_since = (
        F.sum("n_requests")
        .over(month_window.rowsBetween(0, Window.unboundedFollowing))
        .alias("since")
    )
    volumes = (
        unmatched.groupBy("kind", "first_month")
        .agg(n_requests)
        .select("kind", "first_month", n_before, n_since)
    )
    word_stats = stage(
        _words(unmatched, MIN_CANDIDATE_LENGTH)
        .groupBy("kind", "token")
        .agg(
            F.min("first_month").alias("first_month"),
            F.sum("count").alias("n_lines"),
            n_requests,
        )
    )
    return (
        skew_join(word_stats, volumes, ["kind", "first_month"], "inner")
        .filter(
            F.expr("pow(since / (before + since), n_requests)") * word_stats.count()
            <= false_alarms
        )
        .selectExpr(
            *word_stats.columns,
            "double(n_requests) * before / since AS expected_before",
        )
    )


def vocabulary_coverage(spark: SparkSession, source: Location) -> DataFrame:
    """Count the lines where each term is selected, shadowed by an earlier term, or found in the other text column."""
    vocabulary = build_vocabulary_table(spark)
    mentions = (
        read_tagged_texts(spark, source)
        .select(
            "kind",
            "n_lines",
            F.col("term").alias("chosen"),
            _explode_distinct_tokens().alias("term"),
        )
        .join(F.broadcast(vocabulary), "term")
    )
    usage_conditions = {
        "n_chosen": "kind = term_kind AND term = chosen",
        "n_hidden": "kind = term_kind AND term != chosen",
        "n_other_column": "kind != term_kind",
    }
    return (
        mentions.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("term_kind", "term")
        .agg(
            *[
                F.expr(f"sum(IF({condition}, n_lines, 0))").alias(name)
                for name, condition in usage_conditions.items()
            ]
        )
        .withColumnRenamed("term_kind", "kind")
    )


def near_miss_terms(spark: SparkSession, source: Location) -> DataFrame:
    """Find words in unmatched texts that are a plural, prefix or single-edit typo of a term of the same kind.

    Each term's variants are precomputed so that words can be matched to terms with an equi-join.
    """
    variants = {
        (kind.name, term, spelling): miss_type
        for kind in KINDS
        for term in kind.terms
        for miss_type in reversed(NEAR_MISS_TYPES)
        for spelling in _generate_near_misses(term, miss_type)
    }
    variant_lookup = create_constant_table(
        spark,
        ["kind", "term", "spelling", "relation"],
        [(*key, miss_type) for key, miss_type in variants.items()],
    )
    max_length = max(len(spelling) for _, _, spelling in variants)
    masked_tokens = F.transform(
        F.sequence(F.lit(1), F.length("token")),
        lambda pos: F.overlay("token", F.lit(_WILDCARD), pos),
    )
    return (
        _count_unmatched_words(read_tagged_texts(spark, source), MIN_NEAR_MISS_LENGTH)
        .filter(F.length("token") <= max_length)
        .withColumn(
            "spelling", F.explode(F.array_append(masked_tokens, F.col("token")))
        )
        .join(F.broadcast(variant_lookup), ["kind", "spelling"])
        .groupBy("kind", "token", "term")
        .agg(
            F.min_by(
                "relation",
                F.array_position(F.lit(list(NEAR_MISS_TYPES)), F.col("relation")),
            ).alias("relation"),
            F.max("n_lines").alias("n_lines"),
        )
    )


def tagger_accuracy(spark: SparkSession, source: Location) -> DataFrame:
    """Compute per-term precision and recall of item standardization against each line's latest manual label."""
    lines = with_item_term(
        read_lines(spark, source, ITEM.column).join(
            read_labels(spark, source), "line_id"
        )
    )
    is_predicted = F.col("term") == F.col("item_term")
    is_labelled = F.col("term") == F.col("item_label")
    return (
        lines.withColumn(
            "term", F.explode(F.array_distinct(F.array("item_term", "item_label")))
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            F.count_if(is_predicted).alias("n_predicted"),
            F.count_if(is_labelled).alias("n_labelled"),
            F.count_if(is_predicted & is_labelled).alias("n_agreed"),
        )
        .withColumn("precision_rate", F.try_divide("n_agreed", "n_predicted"))
        .withColumn("recall_rate", F.try_divide("n_agreed", "n_labelled"))
    )


def _explode_distinct_tokens() -> Column:
    return F.explode(F.array_distinct(split_tokens("expanded")))


def _words(texts: DataFrame, min_length: int) -> DataFrame:
    return texts.withColumn("token", _explode_distinct_tokens()).filter(
        is_word(F.col("token"), min_length)
    )


def _count_unmatched_words(texts: DataFrame, min_length: int) -> DataFrame:
    """Count the unmatched lines containing each ``token`` that is a word."""
    words = _words(texts.filter("term IS NULL"), min_length)
    return words.groupBy("kind", "token").agg(F.sum("n_lines").alias("n_lines"))


def _generate_near_misses(term: str, miss_type: str) -> Iterator[str]:
    if miss_type == "plural":
        yield from (term + "s", term + "es")
    elif miss_type == "cut_off":
        yield from (term[:length] for length in range(MIN_NEAR_MISS_LENGTH, len(term)))
    else:
        for pos in range(len(term) + 1):
            head, tail = term[:pos], term[pos:]
            transposed = tail[:2][::-1] + tail[2:]
            yield from (
                head + _WILDCARD + tail,
                head + _WILDCARD + tail[1:],
                head + tail[1:],
                head + transposed,
            )
