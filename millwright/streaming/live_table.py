"""Shared support for streaming jobs: reading a table as a stream and applying each micro-batch exactly once."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.sources.schemas import Table
from millwright.sources.store import ParquetStore
from millwright.workspace import (
    list_completed_outputs,
    is_folder,
    new_scratch_folder,
    stage,
    staging_scope,
)

# Approximate number of micro-batches used to process the files that exist when a stream starts.
CATCH_UP_BATCHES = 3


class LiveTable(ABC):
    """Base class for a stored table maintained by a streaming query.

    The checkpoint and the tables share one folder and must be kept together. After a restart, Spark replays
    the last micro-batch with the same batch id, and the tables skip batches they have already committed.

    Args:
        spark: The Spark session.
        folder: Root folder, which several jobs may share. Defaults to a new scratch folder.
        name: Subfolder for all of this stream's data.
    """

    def __init__(self, spark: SparkSession, folder: str | None, name: str) -> None:
        self.spark = spark
        self.folder = f"{folder or new_scratch_folder(spark)}/{name}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each micro-batch's new or updated rows are passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        batch_counter = count()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope(self.spark):
                # The first batch may be a replay that the tables skip. Materialize it so Spark still updates its state.
                self.store(
                    batch_df if next(batch_counter) else stage(batch_df), batch_id
                )

        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, source: str, table: Table) -> DataFrame:
        """Ingest the source table's unprocessed files and return the updated result."""
        self.start(
            read_table_stream(self.spark, source, table, self.folder)
        ).awaitTermination()
        return self.read()


def read_table_stream(
    spark: SparkSession,
    source: str,
    table: Table,
    work_folder: str,
    n_batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Read a Parquet table from the ``source`` folder as a stream with its declared schema.

    A table stored as a folder is streamed in place. A single-file table cannot grow or be read in batches,
    so it is first split into several files in ``work_folder``. Later calls raise if its rows have changed.
    """
    store = ParquetStore(spark, source)
    source_df = store.read(table)
    location = store.location(table)
    if not is_folder(spark, location):
        location = f"{work_folder}/feed"
        if "feed" in list_completed_outputs(spark, work_folder):
            if _compute_checksum(source_df) != _compute_checksum(
                spark.read.schema(table.schema).parquet(location)
            ):
                raise ValueError(
                    f"{store.location(table)} was replaced: a stream can only follow a folder of files"
                )
        else:
            rows_per_file = math.ceil(
                source_df.count() / (n_batches * spark.sparkContext.defaultParallelism)
            )
            source_df.write.option("maxRecordsPerFile", rows_per_file).mode(
                "overwrite"
            ).parquet(location)
        source_df = spark.read.schema(table.schema).parquet(location)
    files_per_batch = max(1, math.ceil(len(source_df.inputFiles()) / n_batches))
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )


def _compute_checksum(df: DataFrame) -> Row:
    return df.agg(
        F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)"))
    ).first()
