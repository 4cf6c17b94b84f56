"""Streaming standardization of purchase lines. Redelivered lines are deduplicated, however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.plans.purchases.texts import (
    KINDS,
    normalize_and_tag,
    unpivot_texts,
    tag_terms,
    filter_lines_with_text,
)
from millwright.sources.batch_table import BatchTable
from millwright.sources.schemas import LONG, TIMESTAMP_NTZ, PURCHASES, TEXT, Table
from millwright.streaming.live_table import LiveTable

TAGGED_LINES = Table(
    "tagged_lines",
    line_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    **{kind.term_column: TEXT for kind in KINDS},
)
REVIEW_QUEUE = Table(
    "review_queue",
    kind=TEXT,
    expanded=TEXT,
    n_lines=LONG,
    first_requested=TIMESTAMP_NTZ,
    last_requested=TIMESTAMP_NTZ,
)

_NUM_SALTS = 256


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate the stream on ``keys``, emitting each row only in the micro-batch where its key first appears.

    Spark's state store holds only keys. A salted first pass spreads duplicates across tasks, so that a hot key
    does not overload a single task.
    """
    salted_df = stream_df.withColumn(
        "salt", F.spark_partition_id() % _NUM_SALTS
    ).dropDuplicates([*keys, "salt"])
    return salted_df.drop("salt").dropDuplicates(list(keys))


class LiveTaggedLines(LiveTable):
    """Purchase lines tagged with their standardized reason and item."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "live_tagged_lines")
        self.table = BatchTable(spark, self.folder, TAGGED_LINES)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            tag_terms(filter_lines_with_text(stream_df), *KINDS).select(
                *TAGGED_LINES.columns
            ),
            "line_id",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveReviewQueue(LiveTable):
    """Non-junk texts that match no term, grouped by expanded form, with line counts and first/last request times."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "live_review_queue")
        self.table = BatchTable(
            spark, self.folder, REVIEW_QUEUE, key=["kind", "expanded"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        unmatched_df = normalize_and_tag(unpivot_texts(stream_df)).filter(
            "term IS NULL"
        )
        deduped_df = deduplicate_stream(
            unmatched_df.select("line_id", "kind", "expanded", "requested_at"),
            "line_id",
            "kind",
        )
        return deduped_df.selectExpr(
            "kind",
            "expanded",
            "1L AS n_lines",
            "requested_at AS first_requested",
            "requested_at AS last_requested",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.accumulate(
            batch_id,
            batch_df,
            n_lines=F.sum,
            first_requested=F.min,
            last_requested=F.max,
        )

    def read(self) -> DataFrame:
        return self.table.read()


def stream_tag_purchases(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Standardize the purchase lines not yet in ``destination`` and return all stored lines."""
    return LiveTaggedLines(spark, destination).catch_up(source, PURCHASES)


def stream_review_queue(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Update the review queue in ``destination`` with unmatched texts from new purchases and return it."""
    return LiveReviewQueue(spark, destination).catch_up(source, PURCHASES)
