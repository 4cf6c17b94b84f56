"""Staging of intermediate results in the cluster's shared checkpoint folder, so that they survive executor loss."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000

_run_folders: dict[str, str] = {}
_apps_with_package: set[str] = set()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new path under the shared checkpoint folder. It is deleted when the Spark application exits.

    The checkpoint folder is set by ``spark.checkpoint.dir`` and is optional only for local sessions.
    """
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_folder = tempfile.gettempdir()
    if checkpoint_folder not in _run_folders:
        folder = f"{checkpoint_folder.rstrip('/')}/millwright-{uuid.uuid4().hex}"
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _run_folders[checkpoint_folder] = folder
    return f"{_run_folders[checkpoint_folder]}/{uuid.uuid4().hex}"


def new_staging_folder(spark: SparkSession) -> str:
    """Return a new folder path, deleted when the enclosing :func:`staging_scope` (or else the application) exits."""
    scope_folder = _scope_folder.get()
    return (
        f"{scope_folder}/{uuid.uuid4().hex}"
        if scope_folder
        else new_scratch_folder(spark)
    )


class DisposableFolder:
    """A :func:`new_staging_folder` that can be deleted early, for output that later iterations supersede."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = new_staging_folder(spark)
        self._file_system, self._made = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder immediately. DataFrames staged in it can no longer be read."""
        self._file_system.delete(self._made, True)


def stage(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``frame`` to Parquet and truncate its lineage, for results that are read more than once.

    Parquet works better here than a checkpoint: later reads benefit from column pruning, and the
    planner sees the actual size instead of an estimate that grows with every upstream join.
    """
    spark = frame.sparkSession
    folder = folder or new_staging_folder(spark)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def stage_with_ids(frame: DataFrame) -> DataFrame:
    """Add a unique ``id`` column and :func:`stage` the result. The ids are arbitrary; staging keeps them stable."""
    return stage(frame.withColumn("id", F.monotonically_increasing_id()))


def stage_bucketed(
    frame: DataFrame, bucket_column: str, n_buckets: int, folder: str | None = None
) -> DataFrame:
    """Stage ``frame`` as a bucketed table.

    Tables with the same bucket count can be grouped and joined on ``bucket_column`` without a shuffle.
    """
    spark = frame.sparkSession
    table_name = f"millwright_{uuid.uuid4().hex}"
    n_buckets = min(n_buckets, _MAX_BUCKETS)
    writer = frame.repartition(n_buckets, bucket_column).write.bucketBy(
        n_buckets, bucket_column
    )
    writer.saveAsTable(table_name, "parquet", path=folder or new_staging_folder(spark))
    # Bucketing requires a catalog table. The DataFrame retains the bucket metadata after the table is dropped.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within the block on exit, so that it does not accumulate in long-running jobs."""
    folder = new_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def tentative_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new folder path made of ``prefix`` and a random suffix. The folder is deleted if the block raises."""
    folder = f"{prefix}{uuid.uuid4().hex}"
    try:
        yield folder
    except Exception:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        raise


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers, unless it was loaded from an archive they already have."""
    package_folder = Path(__file__).parent
    sc = spark.sparkContext
    if sc.applicationId in _apps_with_package or not package_folder.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_folder.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_folder.parent).as_posix(),
                module.read_bytes(),
            )
    sc.addPyFile(
        write_file(spark, f"{new_scratch_folder(spark)}.zip", buffer.getvalue())
    )
    _apps_with_package.add(sc.applicationId)


def distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to all current and future executors and return its name in ``SparkFiles``."""
    location = write_file(spark, new_scratch_folder(spark), content)
    spark.sparkContext.addFile(location)
    return location.rpartition("/")[2]


def write_file(spark: SparkSession, location: str, content: bytes = b"") -> str:
    """Write a small new file to any Hadoop-compatible file system and return its fully qualified path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a folder, on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subfolders of ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return [
        entry.getPath().getName()
        for entry in file_system.listStatus(path)
        if entry.isDirectory()
    ]


def list_completed_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders of ``folder`` that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    ]


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
