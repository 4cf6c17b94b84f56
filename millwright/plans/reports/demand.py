"""Reports on item demand by reason, site and month, and on items frequently purchased together."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.dates import month_of
from millwright.operators.grouping import global_sum
from millwright.operators.lookup import skew_join
from millwright.plans.purchases.texts import (
    ITEM,
    KINDS,
    REASON,
    TEXT_COLUMNS,
    read_item_lines,
    read_lines,
    tag_terms,
)
from millwright.plans.reschedules.history import first_rows
from millwright.sources.schemas import ORDER_HISTORY
from millwright.sources.store import Location, read_table
from millwright.workspace import stage


def reason_item_matrix(spark: SparkSession, source: Location) -> DataFrame:
    """Count lines and orders per standard reason and item. Lift above 1 marks an item overrepresented for a reason."""
    lines = tag_terms(
        read_lines(spark, source, "numero_otm", *TEXT_COLUMNS).dropna(
            subset=TEXT_COLUMNS
        ),
        *KINDS,
    )
    pair_counts = stage(
        lines.dropna(subset=[REASON.term_column, ITEM.term_column])
        .groupBy(
            F.col(REASON.term_column).alias("reason_term"),
            F.col(ITEM.term_column).alias("item_term"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("numero_otm").alias("n_orders"),
        )
    )
    # In both windows, the partition size is bounded by the vocabulary size.
    item_share = F.col("n_lines") / F.sum("n_lines").over(
        Window.partitionBy("reason_term")
    )
    overall_share = F.sum("n_lines").over(Window.partitionBy("item_term")) / global_sum(
        pair_counts, "n_lines"
    )
    return pair_counts.withColumns(
        {"item_share": item_share, "lift": item_share / overall_share}
    )


def item_monthly_demand(spark: SparkSession, source: Location) -> DataFrame:
    """Count lines per site, standard item and month, with the prior month's count and a rolling three-month total."""
    history = read_table(spark, source, ORDER_HISTORY).filter("numero_otm IS NOT NULL")
    order_sites = first_rows(history, "nombre_faena").select(
        "numero_otm", "nombre_faena"
    )
    # Pre-aggregate before the join so that even the largest order has only one row per term and month.
    monthly_counts = (
        read_item_lines(spark, source, "numero_otm", "requested_at")
        .filter("requested_at IS NOT NULL")
        .groupBy(
            "numero_otm", "item_term", month_of("requested_at").alias("month_start")
        )
        .count()
        .join(order_sites, "numero_otm", "left")
        .groupBy("nombre_faena", "item_term", "month_start")
        .agg(F.sum("count").alias("n_lines"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    month_window = Window.partitionBy("nombre_faena", "item_term").orderBy(month_index)
    return monthly_counts.withColumns(
        {
            "previous_month_lines": F.coalesce(
                F.sum("n_lines").over(month_window.rangeBetween(-1, -1)), F.lit(0)
            ),
            "three_month_lines": F.sum("n_lines").over(
                month_window.rangeBetween(-2, 0)
            ),
        }
    )


def frequent_item_sets(
    spark: SparkSession,
    source: Location,
    max_size: int = 4,
    min_orders: int = 3,
    min_support: float = 0.0005,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` standard items across orders, as candidates for stocked kits.

    Itemsets are extended one item at a time, and infrequent ones are pruned. Unlike FP-growth, this stops at
    ``max_size``, which matters because a few standing orders request nearly every item.
    """
    if max_size < 2:
        raise ValueError("a set has at least two items")
    lines = read_item_lines(spark, source, "numero_otm").filter(
        "numero_otm IS NOT NULL"
    )
    # Terms are deduplicated, so the basket size is bounded by the vocabulary size.
    order_baskets = lines.groupBy("numero_otm").agg(
        F.sort_array(F.collect_set("item_term")).alias("rest")
    )
    baskets = stage(order_baskets.groupBy("rest").agg(F.count("*").alias("n")))
    n_baskets = baskets.agg(F.sum("n")).first()[0] or 0
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * n_baskets))

    frequent_sets = []
    candidates = _grow(baskets.withColumn("item_set", F.lit(None).cast("string")))
    for size in range(2, max_size + 1):
        candidates = _grow(
            skew_join(candidates, frequent_sets[-1], "item_set", "left_semi")
            if frequent_sets
            else candidates
        )
        support_counts = candidates.groupBy("item_set").agg(
            F.lit(size).alias("set_size"), F.sum("n").alias("n_orders")
        )
        frequent_sets.append(
            stage(support_counts.filter(F.col("n_orders") >= min_count))
        )
    return reduce(DataFrame.unionByName, frequent_sets).withColumn(
        "support", F.try_divide("n_orders", F.lit(n_baskets))
    )


def _grow(candidates: DataFrame) -> DataFrame:
    """Extend each candidate itemset by one item, producing a row for each later item in its basket."""
    return candidates.select("*", F.posexplode("rest").alias("index", "item")).select(
        F.concat_ws(" ", "item_set", "item").alias("item_set"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "n",
    )
