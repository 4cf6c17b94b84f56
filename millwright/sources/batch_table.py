"""Parquet tables updated in numbered batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from millwright.operators.lookup import skew_join
from millwright.sources.schemas import INT, LONG, Table
from millwright.workspace import list_completed_outputs, stage

BATCHES_PER_SNAPSHOT = 24

# Bucket ids are stored with the rows, so this must not change for an existing table.
_NUM_BUCKETS = 2**14

_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class BatchTable:
    """A merge-on-read table with one subfolder of changed rows per batch, so write cost scales with batch size.

    A batch is committed once its write finishes, and writing it again is a no-op. A job that computes batch
    ``n`` from ``read(before=n)`` can therefore be interrupted at any point and rerun. The full table is
    periodically compacted into a snapshot to keep reads fast. This class never deletes committed data, but
    subfolders older than the second-latest snapshot are no longer needed.

    Args:
        spark: The Spark session.
        base_path: The parent folder. The table is stored in a subfolder named after it.
        table: The table's name and schema.
        key: The upsert key columns. Without a key, the table is append-only.
        batches_per_snapshot: The number of batches between snapshots.
        cluster_by: An expression that is hashed to bucket and co-locate rows, so that a read with ``matching``
            skips the row groups of all other buckets. Once set, it must not change.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        table: Table,
        key: Sequence[str] = (),
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        cluster_by: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = f"{base_path.rstrip('/')}/{table.name}"
        self.table = table
        self.key = list(key)
        self.batches_per_snapshot = batches_per_snapshot
        self._bucket = (
            None
            if cluster_by is None
            else F.pmod(F.xxhash64(cluster_by), F.lit(_NUM_BUCKETS))
        )
        bucket_column = {} if cluster_by is None else {"_bucket": INT}
        self._stored = Table(
            table.name,
            **table.types,
            _batch=LONG,
            _deleted=BooleanType(),
            **bucket_column,
        )
        self._has_buckets: dict[str, bool] = {}

    def last_batch(self) -> int | None:
        """Return the latest committed batch id, or None if there is none."""
        return max(
            (
                batch_id
                for batch_ids in self._finished().values()
                for batch_id in batch_ids
            ),
            default=None,
        )

    def next_batch(self) -> int:
        """Return the latest committed batch id plus one, or 0 for a new table."""
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is committed. A snapshot covers all batches up to and including its own."""
        committed = self._finished()
        return batch_id in committed["batch"] or any(
            batch_id <= snapshot_id for snapshot_id in committed["snapshot"]
        )

    def all_versions(self, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` plus superseded and deleted ones. Needs no join and suffices for sampling."""
        return self._scan(self._folders(before)).select(*self.table.columns)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version of each row, excluding deleted rows.

        Args:
            before: Exclude this batch and all later ones.
            matching: Keep only rows that match a row of this DataFrame on all of its columns.
                The filter runs first, so only the versions of those rows are compared. For a clustered table the
                DataFrame must contain the ``cluster_by`` columns, and is read twice.
        """
        folders = self._folders(before)
        versions = self._scan(folders)
        if matching is not None and folders:
            if self._is_clustered(folders[0]):
                buckets = matching.agg(F.collect_set(self._bucket)).first()[0]
                versions = versions.filter(
                    f"_bucket IN ({', '.join(map(str, buckets))})"
                    if buckets
                    else "false"
                )
            versions = skew_join(
                versions,
                matching,
                matching.columns,
                "left_semi",
                null_safe=True,
                narrow="rows",
            )
        if self.key and len(folders) > 1:
            updates = self._scan(folders[1:]).select(*self.key, "_batch")
            key_conditions = [
                versions[column].eqNullSafe(updates[column]) for column in self.key
            ]
            versions = versions.join(
                updates,
                [*key_conditions, updates["_batch"] > versions["_batch"]],
                "left_anti",
            )
        return versions.filter(~F.col("_deleted")).select(*self.table.columns)

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows that a committed batch inserted, updated or deleted."""
        return self._scan([f"batch-{batch_id}"]).select(*self.table.columns)

    def write(
        self, batch_id: int, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Write ``df`` as ``batch_id`` unless already committed. Rows matching ``delete_where`` become tombstones."""
        if self.has(batch_id):
            return
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.table.name} is at batch {last_batch_id} and cannot take batch {batch_id}"
            )
        self._save(
            f"batch-{batch_id}",
            batch_id,
            df,
            F.lit(False) if delete_where is None else delete_where,
        )
        if len(self._folders()) > self.batches_per_snapshot:
            self._save(f"snapshot-{batch_id}", batch_id, self.read(), F.lit(False))

    def accumulate(
        self, batch_id: int, df: DataFrame, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Aggregate ``df`` by key and merge it with the stored rows, using one aggregate function per column."""
        aggregates = [
            agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
        ]
        aggregated = df.groupBy(*self.key).agg(*aggregates)
        if self._folders(before=batch_id):
            aggregated = stage(aggregated)
            existing = self.read(before=batch_id, matching=aggregated.select(*self.key))
            aggregated = (
                existing.unionByName(aggregated).groupBy(*self.key).agg(*aggregates)
            )
        self.write(batch_id, aggregated)

    def _finished(self) -> dict[str, list[int]]:
        name_parts = [
            name.partition("-")
            for name in list_completed_outputs(self.spark, self.path)
        ]
        return {
            kind: sorted(
                int(batch_id) for prefix, _, batch_id in name_parts if prefix == kind
            )
            for kind in ("batch", "snapshot")
        }

    def _folders(self, before: int | None = None) -> list[str]:
        """List the folders of the latest snapshot, if any, and all subsequent batches."""
        visible = {
            kind: [
                batch_id
                for batch_id in batch_ids
                if before is None or batch_id < before
            ]
            for kind, batch_ids in self._finished().items()
        }
        if not visible["snapshot"]:
            return [f"batch-{batch_id}" for batch_id in visible["batch"]]
        snapshot_id = visible["snapshot"][-1]
        return [
            f"snapshot-{snapshot_id}",
            *[
                f"batch-{batch_id}"
                for batch_id in visible["batch"]
                if batch_id > snapshot_id
            ],
        ]

    def _is_clustered(self, folder: str) -> bool:
        """Return whether rows are bucketed from ``folder`` on. Clustering added later applies from the next snapshot."""
        if self._bucket is not None and folder not in self._has_buckets:
            self._has_buckets[folder] = (
                "_bucket" in self.spark.read.parquet(f"{self.path}/{folder}").columns
            )
        return self._has_buckets.get(folder, False)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._stored.schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )

    def _save(
        self, folder: str, batch_id: int, df: DataFrame, is_deleted: Column
    ) -> None:
        metadata_columns = {
            "_batch": F.lit(batch_id),
            "_deleted": is_deleted,
            "_bucket": F.lit(self._bucket),
        }
        versions = self._stored.conform(df.withColumns(metadata_columns))
        if self._bucket is not None:
            # Unlike a repartition, a rebalance lets Spark split a skewed bucket across several tasks.
            versions = versions.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket"
            )
        versions.write.mode("overwrite").options(**_WRITE_OPTIONS).parquet(
            f"{self.path}/{folder}"
        )
