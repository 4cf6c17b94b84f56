"""Context vectors and synonym suggestions for words used in place of vocabulary terms.

Brands and adjectives occur in both matched and unmatched texts. A word that occurs mostly in unmatched texts is
treated as a substitute for a term: jargon, a misspelling, or a missing vocabulary entry. A text's head word is its
first term or substitute, and the remaining tokens, including stock numbers, are that word's context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.terms import split_tokens
from millwright.functions.text import is_word
from millwright.functions.vocabulary import MIN_TERM_LENGTH
from millwright.operators.grouping import first_per_group
from millwright.operators.lookup import skew_join
from millwright.plans.purchases.texts import read_tagged_texts
from millwright.sources.store import Location
from millwright.workspace import stage, stage_with_ids

# A word is a substitute if more than this fraction of the lines containing it match no term.
MIN_SUBSTITUTE_SHARE = 0.65

# Texts with more distinct words than this, such as pasted notes, are down-weighted to cap their total weight.
FULL_WEIGHT_WORDS = 8


def read_texts_with_head_word(spark: SparkSession, source: Location) -> DataFrame:
    """Stage and return the distinct ``expanded`` texts per kind, with ``term``, ``n_lines`` and a nullable ``head``."""
    texts = read_tagged_texts(spark, source).groupBy("kind", "expanded", "term")
    texts = stage_with_ids(texts.agg(F.sum("n_lines").alias("n_lines")))
    words = texts.select(
        "id",
        "kind",
        "term",
        "n_lines",
        F.posexplode(F.array_distinct(split_tokens("expanded"))).alias("place", "word"),
    ).filter(is_word(F.col("word"), MIN_TERM_LENGTH))
    unmatched_share = F.expr("sum(IF(term IS NULL, n_lines, 0)) / sum(n_lines)")
    is_candidate = (unmatched_share > MIN_SUBSTITUTE_SHARE) | F.bool_or(
        F.col("word") == F.col("term")
    )
    head_candidates = stage(
        words.groupBy("kind", "word")
        .agg(is_candidate.alias("leads"))
        .filter("leads")
        .drop("leads")
    )
    candidates_by_text = skew_join(
        words, head_candidates, ["kind", "word"], "left_semi"
    ).groupBy("id")
    return stage(
        texts.join(
            candidates_by_text.agg(F.min_by("word", "place").alias("head")),
            "id",
            "left",
        ).drop("id")
    )


def build_context_vectors(texts: DataFrame, subject_column: str) -> DataFrame:
    """Build a unit vector per kind and ``subject_column`` value, as rows of ``context`` and ``strength``.

    Strength is positive pointwise mutual information (PPMI) scaled by the square root of the weighted co-occurrence
    count. Contexts unique to one subject are dropped because they carry no similarity signal.
    """
    tokens = F.array_distinct(split_tokens("expanded"))
    weight = F.col("n_lines") * F.least(F.lit(1.0), FULL_WEIGHT_WORDS / F.size(tokens))
    cooccurrences = stage(
        texts.filter("head IS NOT NULL")
        .withColumn("n", weight)
        .withColumn("context", F.explode(F.array_remove(tokens, F.col("head"))))
        .groupBy("kind", subject_column, "context")
        .agg(F.sum("n").alias("n"))
    )
    with_totals = cooccurrences
    for name, keys in {
        "n_subject": ["kind", subject_column],
        "n_context": ["kind", "context"],
        "n_all": ["kind"],
    }.items():
        with_totals = skew_join(
            with_totals,
            cooccurrences.groupBy(*keys).agg(F.sum("n").alias(name)),
            keys,
            "inner",
            keys_like=cooccurrences,
        )
    strength = F.expr("sqrt(n) * ln(n * n_all / (n_subject * n_context))").alias(
        "strength"
    )
    ppmi_scores = stage(
        with_totals.filter("n < n_context")
        .select("kind", subject_column, "context", strength)
        .filter("strength > 0")
    )
    norms = ppmi_scores.groupBy("kind", subject_column).agg(
        F.expr("sqrt(sum(strength * strength)) AS norm")
    )
    return skew_join(ppmi_scores, norms, ["kind", subject_column], "inner").selectExpr(
        "kind", subject_column, "context", "strength / norm AS strength"
    )


def term_synonym_suggestions(
    spark: SparkSession,
    source: Location,
    min_similarity: float = 0.7,
    min_lines: int = 5,
) -> DataFrame:
    """Suggest synonyms by pairing each substitute word with the vocabulary term whose contexts are most similar.

    ``n_lines`` counts the unmatched lines with that head word, which would match if it were added as an abbreviation.
    ``similarity`` is the cosine similarity of the two vectors, and ``shared_contexts`` counts their common contexts.
    """
    texts = read_texts_with_head_word(spark, source)
    head_stats = texts.groupBy("kind", "head").agg(
        F.expr("sum(IF(term IS NULL, n_lines, 0)) AS n_lines"),
        F.expr("bool_or(head <=> term) AS is_term"),
    )
    eligible_heads = head_stats.filter(
        F.col("is_term") | (F.col("n_lines") >= min_lines)
    )
    vectors = stage(
        skew_join(
            build_context_vectors(texts, "head"),
            eligible_heads,
            ["kind", "head"],
            "inner",
            keys_like=texts,
        )
    )
    term_vectors = vectors.filter("is_term").selectExpr(
        "kind", "context", "head AS term", "strength AS term_strength"
    )
    # Each context matches a term at most once, so the join fan-out is bounded by the vocabulary size.
    similarities = (
        skew_join(
            vectors.filter("NOT is_term"), term_vectors, ["kind", "context"], "inner"
        )
        .groupBy("kind", F.col("head").alias("word"), "term", "n_lines")
        .agg(
            F.expr("round(sum(strength * term_strength), 6) AS similarity"),
            F.count("*").alias("shared_contexts"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    return first_per_group(
        similarities, ["kind", "word"], [-F.col("similarity"), "term"]
    )
