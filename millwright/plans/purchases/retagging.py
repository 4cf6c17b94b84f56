"""Preview how extra terms and abbreviations would change tagging before adopting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.normalization import normalize
from millwright.functions.terms import (
    expand_abbreviations,
    find_first_phrase,
    find_first_term,
    split_tokens,
)
from millwright.functions.vocabulary import ABBREVIATIONS
from millwright.operators.lookup import skew_join
from millwright.operators.projection import (
    with_columns_no_pushdown,
    create_constant_table,
)
from millwright.plans.purchases.texts import (
    KINDS,
    per_kind,
    unpivot_texts,
    build_vocabulary_table,
)
from millwright.sources.schemas import EXTRA_ABBREVIATIONS, EXTRA_TERMS, PURCHASE_TEXTS
from millwright.sources.store import Location, read_table
from millwright.workspace import stage

# Lookup tables up to this size are inlined in the column expression. Larger ones are joined.
MAX_INLINE_ENTRIES = 1_000


def merge_abbreviations(overrides: DataFrame) -> DataFrame:
    """Return one ``expansion`` per ``abbreviation``: the lexicographically smallest override, or else the default."""
    defaults = create_constant_table(
        overrides.sparkSession, ["abbreviation", "default"], ABBREVIATIONS.items()
    )
    entries = overrides.filter("abbreviation != '' AND expansion != ''").unionByName(
        defaults, allowMissingColumns=True
    )
    return entries.groupBy("abbreviation").agg(
        F.coalesce(F.min("expansion"), F.min("default")).alias("expansion")
    )


def merge_vocabulary(extra_terms: DataFrame) -> DataFrame:
    """Return the distinct default and extra entries as ``kind`` and ``term``. A term may be a phrase."""
    valid_terms = extra_terms.filter(
        (F.col("term") != "") & F.col("kind").isin([kind.name for kind in KINDS])
    )
    return (
        valid_terms.select("kind", "term")
        .union(build_vocabulary_table(extra_terms.sparkSession))
        .distinct()
    )


def match_vocabulary(
    texts: DataFrame,
    vocabulary: DataFrame,
    abbreviations: DataFrame,
    max_inline_entries: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Expand abbreviations in ``normalized`` and add the leftmost-longest match of its ``kind`` as ``new_term``."""
    terms = vocabulary.take(max_inline_entries + 1)
    expansions = abbreviations.take(max_inline_entries + 1)
    if max(len(terms), len(expansions)) > max_inline_entries:
        return _match_by_joins(texts, stage(vocabulary), stage(abbreviations))
    new_term = per_kind(
        lambda kind: find_first_phrase(
            "expanded", [row.term for row in terms if row.kind == kind.name]
        )
    )
    expanded = with_columns_no_pushdown(
        texts, expanded=expand_abbreviations("normalized", dict(expansions))
    )
    return expanded.withColumn("new_term", new_term).drop("expanded")


def retag_with_extra_terms(
    spark: SparkSession, source: Location, max_inline_entries: int = MAX_INLINE_ENTRIES
) -> DataFrame:
    """Tag each distinct text both with and without the manually maintained extra terms and abbreviations."""
    vocabulary = merge_vocabulary(read_table(spark, source, EXTRA_TERMS))
    abbreviations = merge_abbreviations(read_table(spark, source, EXTRA_ABBREVIATIONS))
    texts = (
        unpivot_texts(read_table(spark, source, PURCHASE_TEXTS))
        .filter("raw_text IS NOT NULL")
        .distinct()
    )
    texts = with_columns_no_pushdown(texts, normalized=normalize("raw_text"))
    default_term = per_kind(
        lambda kind: find_first_term("normalized", kind.terms)
    ).alias("default_term")
    matched = match_vocabulary(texts, vocabulary, abbreviations, max_inline_entries)
    return matched.select("kind", "raw_text", default_term, "new_term")


def _match_by_joins(
    texts: DataFrame, vocabulary: DataFrame, abbreviations: DataFrame
) -> DataFrame:
    """Join tokens to their expansions, then join token n-grams of every term length to the vocabulary."""
    texts = stage(
        texts.withColumn(
            "text_key", F.unhex(F.sha2(F.concat_ws(" ", "kind", "raw_text"), 256))
        )
    )
    tokens = texts.select(
        "text_key",
        "kind",
        F.posexplode(split_tokens("normalized")).alias("index", "abbreviation"),
    )
    expanded_token = F.struct(
        "index", F.coalesce("expansion", "abbreviation").alias("words")
    )
    expanded = (
        skew_join(tokens, abbreviations, "abbreviation")
        .groupBy("text_key", "kind")
        .agg(
            split_tokens(
                F.array_join(F.sort_array(F.collect_list(expanded_token))["words"], " ")
            ).alias("tokens")
        )
    )
    term_lengths = vocabulary.agg(F.collect_set(F.size(split_tokens("term")))).first()[
        0
    ]
    ngrams = F.transform(
        "tokens",
        lambda _, index: F.array_join(
            F.slice("tokens", index + 1, F.col("length")), " "
        ),
    )
    candidates = (
        stage(expanded)
        .withColumn("length", F.explode(F.lit(term_lengths)))
        .select("text_key", "kind", F.posexplode(ngrams).alias("index", "term"))
    )
    best_match = F.min_by("term", F.struct("index", -F.length("term"))).alias(
        "new_term"
    )
    matches = (
        skew_join(candidates, vocabulary, ["kind", "term"], "left_semi")
        .groupBy("text_key")
        .agg(best_match)
    )
    return texts.join(matches, "text_key", "left").drop("text_key")
