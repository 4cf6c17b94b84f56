"""Shared definitions and transformations for the two free-text columns of a purchase line.

Cleaning a text is far more expensive than shuffling it, and duplicates are common, so these transformations
deduplicate before cleaning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.terms import (
    normalize_and_expand,
    find_first_phrase,
    standardize,
)
from millwright.functions.vocabulary import ABBREVIATIONS, ITEM_TERMS, REASON_TERMS
from millwright.operators.projection import (
    with_columns_no_pushdown,
    create_constant_table,
)
from millwright.sources.schemas import (
    ITEM_CATALOG,
    PURCHASE_REVIEWS,
    PURCHASES,
    REASON_CATALOG,
    Table,
)
from millwright.sources.store import Location, read_table


@dataclass(frozen=True)
class TextKind:
    """Configuration for a free-text field: its source column, output column, vocabulary and catalog table."""

    name: str
    column: str
    term_column: str
    terms: tuple[str, ...]
    catalog: Table


REASON = TextKind(
    "reason", "motivo_compra", "motivo_compra_limpio", REASON_TERMS, REASON_CATALOG
)
ITEM = TextKind(
    "item", "item_material_o_servicio", "item_limpio", ITEM_TERMS, ITEM_CATALOG
)
KINDS = (REASON, ITEM)
TEXT_COLUMNS = (REASON.column, ITEM.column)


def per_kind(expression: Callable[[TextKind], Column | str]) -> Column:
    """Evaluate ``expression`` for the text kind in each row's ``kind`` column."""
    return F.when(F.col("kind") == REASON.name, expression(REASON)).otherwise(
        expression(ITEM)
    )


def build_vocabulary_table(spark: SparkSession) -> DataFrame:
    """Build a lookup table of every default ``term`` and its ``term_kind``."""
    return create_constant_table(
        spark,
        ["term_kind", "term"],
        [(kind.name, term) for kind in KINDS for term in kind.terms],
    )


def filter_lines_with_text(purchases: DataFrame) -> DataFrame:
    """Keep rows with at least one non-null text column. Empty strings count as present."""
    return purchases.filter(
        F.col(REASON.column).isNotNull() | F.col(ITEM.column).isNotNull()
    )


def distinct_text_pairs(purchases: DataFrame) -> DataFrame:
    """Return the distinct pairs of raw reason and item texts."""
    return filter_lines_with_text(purchases).select(*TEXT_COLUMNS).distinct()


def deduplicate_lines(purchases: DataFrame, *columns: str) -> DataFrame:
    """Return one row per line with ``line_id`` and ``columns``. Assumes redelivered lines are exact duplicates."""
    return purchases.select("line_id", *columns).distinct()


def read_lines(spark: SparkSession, source: Location, *columns: str) -> DataFrame:
    """Read the purchases in ``source`` and apply :func:`deduplicate_lines`."""
    return deduplicate_lines(read_table(spark, source, PURCHASES), *columns)


def read_labels(spark: SparkSession, source: Location) -> DataFrame:
    """Read the latest manual ``item_label`` for each reviewed line. Null means the text mentions no item."""
    reviews = read_table(spark, source, PURCHASE_REVIEWS)
    return reviews.groupBy("line_id").agg(
        F.max_by("item_label", "review_id").alias("item_label")
    )


def unpivot_texts(df: DataFrame) -> DataFrame:
    """Unpivot the two text columns into two rows, each with a ``kind`` and a nullable ``raw_text``."""
    text_structs = [
        F.struct(F.lit(kind.name).alias("kind"), F.col(kind.column).alias("raw_text"))
        for kind in KINDS
    ]
    return df.select("*", F.inline(F.array(*text_structs))).drop(*TEXT_COLUMNS)


def count_texts(df: DataFrame, count_column: str) -> DataFrame:
    """Count the rows of ``df`` per kind and raw text, storing the result in ``count_column``."""
    return (
        unpivot_texts(df)
        .groupBy("kind", "raw_text")
        .agg(F.count("*").alias(count_column))
    )


def tag_terms(
    df: DataFrame, *kinds: TextKind, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> DataFrame:
    """Add a term column for each of ``kinds``, matching only against that kind's text column."""
    term_columns = {
        kind.term_column: standardize(kind.column, kind.terms, abbreviations)
        for kind in kinds
    }
    return with_columns_no_pushdown(df, **term_columns)


def with_item_term(df: DataFrame) -> DataFrame:
    """Replace the item text with its ``item_term``, which is null if no term matches."""
    return (
        tag_terms(df, ITEM)
        .drop(ITEM.column)
        .withColumnRenamed(ITEM.term_column, "item_term")
    )


def read_item_lines(spark: SparkSession, source: Location, *columns: str) -> DataFrame:
    """Read the deduplicated lines in ``source`` that match an item term, with ``columns`` and ``item_term``."""
    return with_item_term(read_lines(spark, source, *columns, ITEM.column)).filter(
        "item_term IS NOT NULL"
    )


def normalize_and_tag(texts: DataFrame) -> DataFrame:
    """Add ``expanded`` and a nullable ``term`` to unpivoted texts, dropping those that normalize to null."""
    expanded = with_columns_no_pushdown(
        texts.filter("raw_text IS NOT NULL"), expanded=normalize_and_expand("raw_text")
    )
    term = per_kind(lambda kind: find_first_phrase("expanded", kind.terms))
    return with_columns_no_pushdown(expanded.filter("expanded IS NOT NULL"), term=term)


def read_tagged_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Apply :func:`normalize_and_tag` to each distinct text in ``source``, with its line count in ``n_lines``."""
    return normalize_and_tag(
        count_texts(read_lines(spark, source, *TEXT_COLUMNS), "n_lines")
    )
