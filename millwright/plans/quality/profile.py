"""Source column profiling, for review before a reload."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.text import strip
from millwright.operators.projection import create_constant_table
from millwright.sources.schemas import (
    ORDER_LOOKUP,
    ORDER_PLANS,
    PLAN_FIELDS,
    PURCHASE_TEXTS,
)
from millwright.sources.store import Location, read_table

PROFILED_COLUMNS = {
    ORDER_PLANS: list(PLAN_FIELDS),
    PURCHASE_TEXTS: PURCHASE_TEXTS.columns,
    ORDER_LOOKUP: ORDER_LOOKUP.columns,
}


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one row of exact statistics per column in one scan. Text statistics are null for non-string columns."""
    text_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    unpivoted = df.unpivot(
        [],
        [F.col(name).cast("string").alias(name) for name in columns],
        "column_name",
        "value",
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("n")
    )
    # Zero-count rows ensure every column gets a profile even if the table is empty.
    zero_counts = create_constant_table(
        df.sparkSession, ["column_name", "n"], [(name, 0) for name in columns]
    )
    values = value_counts.unionByName(zero_counts, allowMissingColumns=True).withColumn(
        "stripped", strip("value")
    )

    text_statistics = {
        "n_blank": "sum(IF(stripped = '', n, 0))",
        "n_padded": "sum(IF(stripped != '' AND stripped != value, n, 0))",
        "max_chars": "coalesce(max(length(value)), 0L)",
    }
    is_text = F.col("column_name").isin(text_columns)
    return values.groupBy("column_name").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
        F.expr("count(value) AS n_distinct"),
        F.expr("max(IF(value IS NULL, 0, n)) AS top_count"),
        *[
            F.when(is_text, F.expr(statistic)).alias(name)
            for name, statistic in text_statistics.items()
        ],
    )


def source_column_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Profile nulls, cardinality, skew, blanks, padding and length for every column that the reloads read."""
    profiles = [
        profile_columns(read_table(spark, source, table), columns).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, columns in PROFILED_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
