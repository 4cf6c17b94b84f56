"""Purchase text cleaning steps: extraction, normalization, abbreviation expansion and term matching."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.normalization import normalize
from millwright.functions.terms import normalize_and_expand, standardize
from millwright.functions.vocabulary import ABBREVIATIONS
from millwright.plans.purchases.texts import (
    ITEM,
    KINDS,
    REASON,
    TextKind,
    distinct_text_pairs,
    tag_terms,
)
from millwright.sources.schemas import PURCHASE_TEXTS
from millwright.sources.store import Location, read_table


def extract_purchase_pairs(spark: SparkSession, source: Location) -> DataFrame:
    """Return the distinct pairs of raw reason and item texts, exactly as stored."""
    return distinct_text_pairs(read_table(spark, source, PURCHASE_TEXTS))


def normalize_purchase_text(spark: SparkSession, source: Location) -> DataFrame:
    """Normalize each distinct reason or item text to plain lowercase words, or null if it has no usable content."""
    return _read_distinct_texts(spark, source, *KINDS).withColumn(
        "normalized", normalize("raw_text")
    )


def expand_abbreviations(
    spark: SparkSession,
    source: Location,
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
) -> DataFrame:
    """Normalize each distinct reason or item text and expand its ``abbreviations``."""
    return _read_distinct_texts(spark, source, *KINDS).withColumn(
        "expanded", normalize_and_expand("raw_text", abbreviations)
    )


def standardize_reason(
    spark: SparkSession, source: Location, terms: Collection[str] = REASON.terms
) -> DataFrame:
    """Return each distinct purchase reason with its leftmost match from ``terms``."""
    return _read_distinct_texts(spark, source, REASON).withColumn(
        "term", standardize("raw_text", terms)
    )


def standardize_item(
    spark: SparkSession, source: Location, terms: Collection[str] = ITEM.terms
) -> DataFrame:
    """Return each distinct item description with its leftmost match from ``terms``."""
    return _read_distinct_texts(spark, source, ITEM).withColumn(
        "term", standardize("raw_text", terms)
    )


def tag_purchase_pairs(spark: SparkSession, source: Location) -> DataFrame:
    """Tag each distinct pair of raw texts with its standardized reason and item."""
    return tag_terms(extract_purchase_pairs(spark, source), *KINDS)


def _read_distinct_texts(
    spark: SparkSession, source: Location, *kinds: TextKind
) -> DataFrame:
    raw_text = F.explode(F.array(*[kind.column for kind in kinds])).alias("raw_text")
    return (
        read_table(spark, source, PURCHASE_TEXTS)
        .select(raw_text)
        .filter("raw_text IS NOT NULL")
        .distinct()
    )
