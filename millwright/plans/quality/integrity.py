"""Validate a loaded warehouse against the integrity constraints that reports rely on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.plans.loading.refresh import order_lookup
from millwright.plans.purchases.texts import KINDS
from millwright.plans.reschedules.star import REASON_ID
from millwright.sources.schemas import REASON_DIMENSION, RESCHEDULE_FACTS, Table
from millwright.sources.store import Location, Store, open_store


def check_warehouse(warehouse: Store, orders: DataFrame) -> DataFrame:
    """Return one row per table and rule, with the number of rows or keys checked and the number of violations."""
    facts, dimension = warehouse.read_together(RESCHEDULE_FACTS, REASON_DIMENSION)
    results = [
        *_check_catalog(REASON_DIMENSION, dimension),
        *[
            result
            for kind in KINDS
            for result in _check_catalog(kind.catalog, warehouse.read(kind.catalog))
        ],
        _check_numbering(
            RESCHEDULE_FACTS,
            facts,
            "numbered_from_one_per_order",
            "n_reprogramacion",
            "otm_id",
        ),
        _check_foreign_key(facts, dimension, REASON_ID, "reason_exists"),
        _check_foreign_key(facts, orders, "otm_id", "order_exists"),
    ]
    return reduce(DataFrame.unionByName, results)


def warehouse_integrity_check(
    spark: SparkSession, source: Location, destination: Location
) -> DataFrame:
    """Run read-only checks on the ids, sequence numbers and foreign keys of the warehouse in ``destination``."""
    warehouse = open_store(spark, destination)
    return check_warehouse(
        warehouse, order_lookup(open_store(spark, source), warehouse)
    )


def _evaluate_rule(table: Table, rule: str, df: DataFrame, condition: str) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{rule}' AS rule",
        "count(*) AS n_checked",
        f"count_if(({condition}) IS NOT TRUE) AS n_broken",
    )


def _check_catalog(table: Table, df: DataFrame) -> list[DataFrame]:
    id_column, text_column = table.columns
    return [
        _check_numbering(table, df, "ids_run_from_one", id_column),
        _evaluate_rule(
            table,
            "texts_are_given_once",
            df.groupBy(text_column).count(),
            f"count = 1 AND {text_column} != ''",
        ),
    ]


def _check_numbering(
    table: Table, df: DataFrame, rule: str, column: str, *group_keys: str
) -> DataFrame:
    # If n rows have n distinct values with min 1 and max n, the sequence has no gaps or duplicates.
    is_gapless = f"count(*) = 0 OR min({column}) = 1 AND max({column}) = sum(count) AND count({column}) = sum(count)"
    sequences = (
        df.groupBy(*group_keys, column)
        .count()
        .groupBy(*group_keys)
        .agg(F.expr(is_gapless).alias("gapless"))
    )
    return _evaluate_rule(table, rule, sequences, "gapless")


def _check_foreign_key(
    facts: DataFrame, dimension: DataFrame, key: str, rule: str
) -> DataFrame:
    valid_keys = dimension.select(key, F.lit(True).alias("is_known")).distinct()
    return _evaluate_rule(
        RESCHEDULE_FACTS,
        rule,
        facts.select(key).distinct().join(valid_keys, key, "left"),
        "is_known",
    )
