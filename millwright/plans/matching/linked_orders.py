"""Group related work orders using the order numbers referenced in purchase texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.text import whole_word
from millwright.operators.components import connected_components
from millwright.operators.lookup import skew_join
from millwright.plans.purchases.texts import TEXT_COLUMNS
from millwright.plans.reschedules.history import read_maintenance_rows, reschedule_count
from millwright.sources.schemas import PURCHASES
from millwright.sources.store import Location, read_table
from millwright.workspace import stage

ORDER_NUMBER_PATTERN = r"^[MR][0-9]{7,}\z"
ORDER_MENTION_PATTERN = whole_word("[MRmr][0-9]{7,}")


def extract_order_links(purchases: DataFrame) -> DataFrame:
    """Return an edge from each purchase line's order to every order mentioned in its texts."""
    mentions = F.regexp_extract_all(
        F.concat_ws(" ", *TEXT_COLUMNS), F.lit(ORDER_MENTION_PATTERN), 0
    )
    return (
        purchases.filter(F.col("numero_otm").rlike(ORDER_NUMBER_PATTERN))
        .select(F.col("numero_otm").alias("one"), F.explode(mentions).alias("mention"))
        .select("one", F.translate("mention", "mr", "MR").alias("other"))
    )


def linked_order_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Return each linked order with its group's minimum order number, size and total reschedule count."""
    members = connected_components(
        extract_order_links(read_table(spark, source, PURCHASES))
    ).toDF("order_number", "component")
    rows_by_order = read_maintenance_rows(spark, source).groupBy(
        F.col("numero_otm").alias("order_number")
    )
    group_stats = (
        members.join(rows_by_order.agg(reschedule_count()), "order_number", "left")
        .groupBy("component")
        .agg(
            F.min("order_number").alias("group_order"),
            F.count("*").alias("group_size"),
            F.sum(F.zeroifnull("n_reschedules")).alias("group_reschedules"),
        )
    )
    return skew_join(members, stage(group_stats), "component", "inner").drop(
        "component"
    )
