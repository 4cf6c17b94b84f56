"""Rows that the loads drop because of data entry errors, with corrections inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.normalization import normalize
from millwright.functions.terms import find_first_term, standardize
from millwright.functions.text import SPACE, strip, whole_word
from millwright.operators.grouping import first_per_group, mode_per_group
from millwright.operators.lookup import skew_join
from millwright.operators.projection import with_columns_no_pushdown
from millwright.plans.purchases.texts import ITEM, KINDS, TEXT_COLUMNS, read_lines
from millwright.plans.reschedules.history import is_maintenance
from millwright.plans.reschedules.star import prepare_order_lookup
from millwright.sources.schemas import ORDER_LOOKUP, ORDER_PLANS
from millwright.sources.store import Location, read_table
from millwright.workspace import stage

STOCK_NUMBER_PATTERN = whole_word("[0-9]{6,}")
LOOSE_ORDER_NUMBER_PATTERN = rf"^{SPACE}*[Mm][0-9]{{7,}}{SPACE}*\z"


def stock_number_items(
    spark: SparkSession, source: Location, min_votes: int = 2
) -> DataFrame:
    """Infer a standard item for each unmatched description from stock numbers seen in matched descriptions.

    A stock number maps to a term if more than half of its matched lines, and at least ``min_votes``, have that
    term. If a description contains several mapped numbers, the one with the most ``votes`` is used.
    """
    lines_by_text = read_lines(spark, source, ITEM.column).groupBy(
        F.col(ITEM.column).alias("raw_text")
    )
    stock_numbers = F.array_distinct(
        F.regexp_extract_all("raw_text", F.lit(STOCK_NUMBER_PATTERN), 0)
    )
    stock_texts = with_columns_no_pushdown(
        lines_by_text.agg(F.count("*").alias("n_lines")), numbers=stock_numbers
    ).filter("size(numbers) > 0")
    tagged = stage(stock_texts.withColumn("term", standardize("raw_text", ITEM.terms)))
    mentions = tagged.withColumn("stock_number", F.explode("numbers")).drop("numbers")

    vote_counts = (
        mentions.filter("term IS NOT NULL")
        .groupBy("stock_number", "term")
        .agg(F.sum("n_lines").alias("votes"))
    )
    term_lookup = mode_per_group(vote_counts, ["stock_number"], "term", "votes")
    term_lookup = term_lookup.filter(F.col("mode_votes") >= min_votes).filter(
        "2 * mode_votes > total_votes"
    )
    term_lookup = stage(
        term_lookup.selectExpr("stock_number", "mode AS term", "mode_votes AS votes")
    )
    candidates = skew_join(
        mentions.filter("term IS NULL").drop("term"),
        term_lookup,
        "stock_number",
        "inner",
    )
    best_matches = first_per_group(
        candidates, ["raw_text"], [-F.col("votes"), "stock_number"]
    )
    return best_matches.select("raw_text", "n_lines", "stock_number", "term", "votes")


def swapped_purchase_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Find lines with swapped text fields: neither matches its own vocabulary, but each matches the other's."""
    lines = read_lines(spark, source, *TEXT_COLUMNS).dropna()
    normalized = with_columns_no_pushdown(
        lines, **{kind.name: normalize(kind.column) for kind in KINDS}
    )
    unmatched = normalized.filter(
        F.coalesce(*[find_first_term(kind.name, kind.terms) for kind in KINDS]).isNull()
    )
    swapped_terms = {
        kind.term_column: find_first_term(other.name, kind.terms)
        for kind, other in zip(KINDS, reversed(KINDS))
    }
    return (
        with_columns_no_pushdown(unmatched, **swapped_terms)
        .select("line_id", *swapped_terms)
        .dropna()
    )


def misfiled_orders(spark: SparkSession, source: Location) -> DataFrame:
    """Find maintenance orders that the load skips only because their number is lowercase or has leading whitespace.

    Each result has the skipped row count, the corrected ``order_number``, and that number's smallest id, if any.
    """
    orders = prepare_order_lookup(read_table(spark, source, ORDER_LOOKUP)).groupBy(
        F.col("numero_otm").alias("order_number")
    )
    return (
        read_table(spark, source, ORDER_PLANS)
        .filter(
            ~is_maintenance() & F.col("numero_otm").rlike(LOOSE_ORDER_NUMBER_PATTERN)
        )
        .groupBy("numero_otm")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("order_number", F.translate(strip("numero_otm"), "m", "M"))
        .join(orders.agg(F.min("otm_id").alias("otm_id")), "order_number", "left")
        .select("numero_otm", "n_rows", "order_number", "otm_id")
    )
