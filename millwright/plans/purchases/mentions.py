"""Extract all term mentions from purchase texts, along with the references that cleaning removes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.normalization import lowercase_and_strip
from millwright.functions.terms import split_tokens
from millwright.functions.text import SPACE, whole_word
from millwright.operators.projection import with_columns_no_pushdown
from millwright.plans.purchases.texts import (
    TEXT_COLUMNS,
    normalize_and_tag,
    per_kind,
    read_lines,
    unpivot_texts,
    build_vocabulary_table,
)
from millwright.sources.store import Location

# Patterns for manually entered references, matched against lowercased text.
REFERENCE_PATTERNS = {
    "date": whole_word("[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{2,4}"),
    "equipment": whole_word("[a-z]{2}-[0-9]{1,3}"),
    "order": whole_word("[mr][0-9]{7,}"),
    "quantity": f"^[0-9]+(?={SPACE})",
}
EARLIEST_YEAR = 1900


def all_concept_mentions(spark: SparkSession, source: Location) -> DataFrame:
    """Return every occurrence of a reason or item term in either text column, with its token position.

    ``is_principal`` flags the mention selected by standardization.
    """
    texts = normalize_and_tag(unpivot_texts(read_lines(spark, source, *TEXT_COLUMNS)))
    texts = texts.withColumn(
        "principal_pos", F.array_position(split_tokens("expanded"), F.col("term"))
    )
    tokens = texts.select(
        "line_id",
        "kind",
        "principal_pos",
        F.posexplode(split_tokens("expanded")).alias("index", "term"),
    )
    token_pos = F.col("index") + 1
    return tokens.join(F.broadcast(build_vocabulary_table(spark)), "term").select(
        "line_id",
        per_kind(lambda kind: kind.column).alias("source_column"),
        token_pos.alias("token_pos"),
        "term",
        F.col("term_kind").alias("kind"),
        token_pos.eqNullSafe(F.col("principal_pos")).alias("is_principal"),
    )


def purchase_text_references(spark: SparkSession, source: Location) -> DataFrame:
    """Extract dates, equipment codes, order numbers and leading quantities from each line's texts."""
    texts = unpivot_texts(read_lines(spark, source, *TEXT_COLUMNS)).filter(
        F.col("raw_text").rlike("[0-9]")
    )
    match_structs = [
        F.struct(
            F.lit(name).alias("ref_kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("matches"),
        )
        for name, pattern in REFERENCE_PATTERNS.items()
    ]
    matches = (
        with_columns_no_pushdown(texts, text=lowercase_and_strip("raw_text"))
        .select("line_id", "kind", F.inline(F.array(*match_structs)))
        .select(
            "line_id",
            "kind",
            "ref_kind",
            F.posexplode("matches").alias("index", "match"),
        )
    )
    return matches.select(
        "line_id",
        per_kind(lambda kind: kind.column).alias("source_column"),
        "ref_kind",
        (F.col("index") + 1).alias("ref_no"),
        F.upper("match").alias("ref_text"),
        F.when(F.col("ref_kind") == "date", _parse_day_month_year("match")).alias(
            "ref_date"
        ),
    )


def _parse_day_month_year(column: str) -> Column:
    """Parse a day-month-year date, reading two-digit years as 20xx. Return null for invalid dates."""
    day, month, year = (F.split(column, "[-/]")[index] for index in range(3))
    full_year = year.cast("int") + F.when(F.length(year) == 2, 2000).otherwise(0)
    return F.when(
        full_year >= EARLIEST_YEAR,
        F.concat_ws("-", full_year, month, day).try_cast("date"),
    )
