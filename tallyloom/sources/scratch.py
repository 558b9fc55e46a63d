"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import using_settings
from tallyloom.sources.folders import Folder, TemporaryFolder
from tallyloom.sources.formats import write_table

_MATERIALIZE_SETTINGS = {
    # Delete shuffle files when the query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, as several copies of each are held outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may lack it."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tallyloom-")


def job_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> Folder:
    """Return a job's output directory: ``out_dir`` if set, else a new one under the shared root."""
    return Folder(
        spark, out_dir or f"{shared_root(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


class MaterializedTable:
    """An intermediate result, computed once and written as a table.

    This truncates the lineage like ``checkpoint()``. Unlike a checkpoint, it supports column and
    partition pruning downstream and gives the optimizer accurate size statistics.
    """

    def __init__(self, rows: DataFrame, partition_by: Sequence[str] = ()):
        self._folder = TemporaryFolder(
            rows.sparkSession, shared_root(rows.sparkSession)
        )
        with using_settings(rows.sparkSession, _MATERIALIZE_SETTINGS):
            self.rows = write_table(
                rows, self._folder / "rows", partition_by=partition_by
            )

    def release(self) -> None:
        """Free the storage early. ``rows`` must not be used afterwards."""
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.release()


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in scratch storage for the lifetime of the application."""
    return MaterializedTable(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but use ``DISK_ONLY`` to leave executor memory free for tasks."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
