"""Parquet tables with atomic, idempotent writes.

Rows are written to a hidden staging folder and committed by renaming it after its batch or load.
Names that already exist are not rewritten. Like Spark's checkpoints, this requires a file system
with atomic renames and a single writer per table.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from hayari.workspace import Folder, OwnFolder, materialize_with_metrics

# Reduces stored or incoming rows with the table's schema to one row per key.
CombineFn = Callable[[DataFrame], DataFrame]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if the folder exists."""
    df.write.partitionBy(*partition_by).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path).select(*df.columns)


def drain_batch(batch_df: DataFrame) -> None:
    """Fully consume a replayed micro-batch, which Spark requires to commit streaming state."""
    batch_df.write.format("noop").mode("append").save()


def write_staged(
    df: DataFrame,
    parent: Folder,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> OwnFolder:
    """Write `df` to a new staging folder under `parent`, hidden from readers of `parent`."""
    staging_folder = OwnFolder(parent, "_draft")
    if partition_by:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    df.write.partitionBy(*partition_by).format(file_format).save(staging_folder.path)
    return staging_folder


class AppendTable:
    """An append-only table with a `batch=<name>` folder per batch, readable as plain Parquet."""

    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str] = ()):
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by

    def append(self, df: DataFrame, batch_name: str | int) -> None:
        """Append a batch unless it has already been committed."""
        target = self._folder / f"batch={batch_name}"
        if not target.exists():
            df = df.select(*self._schema.names)
            write_staged(df, self._folder, self._partition_by).move_to(target)

    def read(self, batch_name: str | int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if `batch_name` is given."""
        folder = (
            self._folder if batch_name is None else self._folder / f"batch={batch_name}"
        )
        if not folder.exists():
            return create_empty_df(folder.spark, self._schema)
        stored_df = folder.spark.read.schema(self._schema).parquet(folder.path)
        return stored_df.select(*self._schema.names)


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Reads merge the latest `snapshot=<id>` with later `changes=<id>` folders using `combine_fn`.
    Every `compact_every` batches, these are compacted into a new snapshot and the older folders
    written by this run are deleted.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine_fn: CombineFn,
        compact_every: int = 240,
    ):
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._combine = combine_fn
        self._compact_every = compact_every
        snapshot_id = max(map(int, folder.names("snapshot=")), default=-1)
        change_ids = sorted(
            n for n in map(int, folder.names("changes=")) if n > snapshot_id
        )
        self._parts = [f"snapshot={snapshot_id}"] * (snapshot_id >= 0) + [
            f"changes={n}" for n in change_ids
        ]
        self._last_batch = max([snapshot_id, *change_ids])
        self._written: list[OwnFolder] = []

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        spark = self._folder.spark
        if not self._parts:
            return create_empty_df(spark, self._schema)
        paths = ((self._folder / part).path for part in self._parts)
        stored_df = spark.read.schema(self._schema).parquet(*paths)
        return self._combine(stored_df).select(*self._schema.names)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it or a later batch has already been committed."""
        if batch_id <= self._last_batch:
            drain_batch(changes)
            return
        self._store(self._combine(changes), f"changes={batch_id}")
        self._last_batch = batch_id
        if len(self._parts) > self._compact_every:
            self._store(self.read(), f"snapshot={batch_id}")
            for stale_folder in self._written[:-1]:
                stale_folder.remove()
            del self._parts[:-1], self._written[:-1]

    def _store(self, df: DataFrame, part: str) -> None:
        staging_folder = write_staged(df.select(*self._schema.names), self._folder)
        staging_folder.move_to(self._folder / part)
        self._parts.append(part)
        self._written.append(staging_folder)


class _Load(NamedTuple):
    """Commit metadata for a load: its sequence number, last merged input position and name."""

    number: int
    position: tuple[int, ...]
    name: str

    @classmethod
    def parse(cls, text: str) -> "_Load":
        number, position, name = text.split("_", 2)
        return cls(
            int(number), tuple(map(int, filter(None, position.split(".")))), name
        )

    @property
    def folder_name(self) -> str:
        return f"load={self.number:010}_{'.'.join(map(str, self.position))}_{self.name}"


class PartitionedTable:
    """A table updated by loads, each of which atomically overwrites a set of partitions.

    Each load is a folder of the partitions it wrote, and reads use each partition's latest version.
    Versions written by this instance are deleted as soon as they are superseded. Superseded
    versions from earlier runs stay on disk and are listed by `stale_folders`.
    """

    def __init__(self, folder: Folder, schema: str, partition_by: str):
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._column = partition_by
        self._latest = _Load(-1, (), "")
        self._valid: dict[str, _Load] = {}
        self._written: dict[_Load, OwnFolder] = {}
        for load in self._loads():
            self._register(load)

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        return sorted(self._valid)

    def written_by(self, partition: str) -> str:
        """Return the name of the load that last wrote `partition`."""
        return self._valid[partition].name

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version of the given partitions, or of all partitions by default."""
        spark = self._folder.spark
        paths = [
            self._path(load, partition)
            for partition, load in self._valid.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return create_empty_df(spark, self._schema)
        reader = spark.read.schema(self._schema).option("basePath", self._folder.path)
        return reader.parquet(*paths).select(*self._schema.names)

    def replace(self, df: DataFrame, load_name: str) -> None:
        """Overwrite only the partitions present in `df`."""
        self._commit(df, self._latest.position, load_name)

    def merge(
        self, changes: DataFrame, position: tuple[int, ...], combine_fn: CombineFn
    ) -> None:
        """Merge changes idempotently, rewriting only the affected partitions.

        Positions must increase: changes at or before the last position are skipped as replays.
        """
        if position <= self._latest.position:
            return
        merged_df = combine_fn(changes)
        if self._valid:
            affected_partitions = collect_set(col(self._column).cast("string"))
            merged_df, metrics = materialize_with_metrics(
                merged_df, touched=affected_partitions
            )
            merged_df = combine_fn(
                self.read(set(metrics["touched"])).unionByName(merged_df)
            )
        self._commit(merged_df, position, "merge")

    def stale_folders(self) -> list[str]:
        """List superseded partition folders still on disk, for a retention job to delete."""
        return [
            self._path(load, partition)
            for load in self._loads()
            for partition in self._partitions_of(load)
            if self._valid[partition] != load
        ]

    def _commit(self, df: DataFrame, position: tuple[int, ...], load_name: str) -> None:
        load = _Load(self._latest.number + 1, position, load_name)
        previous_loads = dict(self._valid)
        staging_folder = write_staged(
            df.select(*self._schema.names), self._folder, [self._column]
        )
        staging_folder.move_to(self._folder / load.folder_name)
        self._register(load)
        for partition, previous_load in previous_loads.items():
            if self._valid[partition] == load and previous_load in self._written:
                self._written[previous_load].remove_entry(f"{self._column}={partition}")
        for stale_load in self._written.keys() - self._valid.values():
            self._written.pop(stale_load).remove()
        self._written[load] = staging_folder

    def _loads(self) -> list[_Load]:
        return [_Load.parse(name) for name in self._folder.names("load=")]

    def _partitions_of(self, load: _Load) -> list[str]:
        return (self._folder / load.folder_name).names(f"{self._column}=")

    def _path(self, load: _Load, partition: str) -> str:
        return f"{self._folder.path}/{load.folder_name}/{self._column}={partition}"

    def _register(self, load: _Load) -> None:
        self._latest = load
        self._valid.update(dict.fromkeys(self._partitions_of(load), load))
