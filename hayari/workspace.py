"""Manage folders and intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from hayari.session import is_local

MAX_LOOKUP_BYTES = 32 * 2**20

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A path on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with `prefix`, with the prefix removed."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def usage(self) -> tuple[int, int]:
        """Return the number of files under this path and their total size in bytes."""
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()


class OwnFolder(Folder):
    """A folder with a unique random name. Only managed folders can be moved or removed."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")
        self.path, self._location = target.path, target._location

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_entry(self, name: str) -> None:
        self._files.delete((self / name)._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for removal on exit, creating it first as `deleteOnExit` requires."""
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the session names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hayari-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_job_folder(spark: SparkSession, work_dir: str | None) -> Folder:
    """Return a job's output folder: `work_dir` if set, or a new subfolder of the shared folder."""
    return (
        Folder(spark, work_dir)
        if work_dir
        else OwnFolder(get_shared_folder(spark), "job")
    )


def get_next_run_folder(job: Folder) -> Folder:
    """Return a job's next `run=<n>` folder, for tables that are fully rewritten on every run."""
    return job / f"run={max(map(int, job.names('run=')), default=0) + 1}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new folder on shared storage, removed when its `scratch_scope` or session ends."""
    folder = OwnFolder(get_shared_folder(spark), "step")
    if scope := _scratch_scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove all scratch folders created inside the `with` block."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to Parquet in a scratch folder and read the table back.

    The table survives executor loss and truncates the lineage. Its size is also known, so Spark
    bases broadcast decisions on the actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark).path}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, partition_by: Sequence[str] = (), /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the named aggregates, computed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_exprs), partition_by),
        observation.get,
    )


def materialize_lookup_table(
    rows: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Materialize the lookup side of a join and add a broadcast hint if it is small enough.

    `payload_bytes` is the size of a row's strings and arrays. Larger tables use a shuffle join,
    and because they are materialized, Spark can split that join's skewed partitions.
    """
    row_bytes = lit(32 + 8 * len(rows.columns)) + payload_bytes
    table, metrics = materialize_with_metrics(rows, size=F.sum(row_bytes))
    return broadcast(table) if (metrics["size"] or 0) <= MAX_LOOKUP_BYTES else table
