"""Count rows from Parquet footer metadata without reading any data pages."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.session import with_settings

_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    # Only the DataSource V2 Parquet reader supports aggregate pushdown.
    "spark.sql.sources.useV1SourceList": "",
    # With one row per file, AQE has nothing to optimize and would add a second job.
    "spark.sql.adaptive.enabled": "false",
}


def count_from_footers(
    spark: SparkSession, folder: str, schema: StructType, *columns: str
) -> tuple[int, ...]:
    """Return the row count of a Parquet folder written by Spark, followed by each column's non-null count.

    The columns must be fixed-width, because Parquet omits statistics for columns with very long strings.
    """
    df = (
        with_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        .read.schema(schema)
        .parquet(folder)
    )
    # Spark sums the row group counts, which yields null if there are no row groups.
    return tuple(
        count or 0
        for count in df.agg(F.count("*"), *map(F.count, columns)).collect()[0]
    )
