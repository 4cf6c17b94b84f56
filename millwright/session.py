"""Build the Spark session for CLI jobs, and clone sessions for per-query settings."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries keep state for every order and line, which does not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Text cleaning is expensive per byte, so even small shuffles benefit from several partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One incremental batch generates more classes than the default codegen cache can retain for the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Job results do not depend on these settings, so jobs can run in any session."""
    builder = SparkSession.builder.appName("millwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, leaving concurrent queries unaffected."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return ``df`` in a cloned session that deletes a query's shuffle files as soon as the query ends.

    Cleanup otherwise waits for garbage collection on the driver, so a loop that stages every iteration fills the disks.
    """
    view_name = f"millwright_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return with_settings(df.sparkSession, _SHUFFLE_CLEANUP).table(view_name)
    finally:
        df.sparkSession.catalog.dropTempView(view_name)
