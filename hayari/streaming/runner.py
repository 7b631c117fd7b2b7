"""Start checkpointed streaming queries and await their termination."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, make_dt_interval
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hayari.session import get_partition_count
from hayari.sources.tables import read_stream, repartition_if_small
from hayari.workspace import Folder, scratch_scope

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# A backlog is processed in a single batch, so its state may not fit in executor heap memory.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def watch_until_end(query: StreamingQuery) -> None:
    """Wait for a query to terminate, logging each batch in which the watermark dropped rows."""
    last_logged_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(10)
        for progress in query.recentProgress:
            num_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if num_dropped and progress.batchId > last_logged_batch_id:
                last_logged_batch_id = progress.batchId
                log.warning(
                    "Batch %d: %d rows were dropped as too late",
                    last_logged_batch_id,
                    num_dropped,
                )


@dataclass(frozen=True)
class WallClock:
    """A stream of wall-clock timestamps, delayed by `lag_seconds` so posts reach a batch first."""

    lag_seconds: int = 20

    def __call__(self, spark: SparkSession) -> DataFrame:
        heartbeats = spark.readStream.format("rate").option("numPartitions", 1).load()
        lag = make_dt_interval(secs=lit(self.lag_seconds))
        return heartbeats.select((current_timestamp() - lag).alias("received_at"))


@dataclass(frozen=True)
class Intake:
    """Source and trigger options for a streaming query.

    By default, the query processes the available files and terminates. With a `poll_interval` such
    as "10 seconds", it keeps polling for new input until it is stopped.

    A polling query also reads `clock`, a heartbeat stream of `received_at`, so ticks advance while
    the feed is idle. Without a clock, only input rows advance time, as required when replaying old
    files. A clock cannot be added or removed once a checkpoint exists.

    `source` replaces the file source, building the stream from a session and a table name.
    `supervise` is called with the running query, which is stopped when the call returns.
    """

    poll_interval: str | None = None
    max_files_per_batch: int | None = None
    clock: Callable[[SparkSession], DataFrame] | None = WallClock()
    source: Callable[[SparkSession, str], DataFrame] | None = None
    supervise: Callable[[StreamingQuery], object] = watch_until_end

    def read(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read an input table as a stream, adding any clock heartbeats as timestamp-only rows."""
        if self.source:
            stream = self.source(spark, name)
        else:
            stream = read_stream(
                spark, data_dir, name, maxFilesPerTrigger=self.max_files_per_batch
            )
        if not (self.poll_interval and self.clock and "received_at" in stream.columns):
            return stream
        heartbeats = self.clock(spark).withColumn("payload", lit(""))
        return stream.unionByName(heartbeats, allowMissingColumns=True).select(
            *stream.columns
        )

    def read_texts(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Like `read`, but repartition a small table to parallelize text processing."""
        stream = self.read(spark, data_dir, name)
        return stream if self.source else repartition_if_small(stream, data_dir, name)


CATCH_UP = Intake()
LIVE_STREAM_OPTIONS = Intake(poll_interval="10 seconds")


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    folder: Folder,
    options: Intake,
    output_mode: str = "append",
) -> None:
    """Call `handler` on each micro-batch. It must be idempotent, as a crash can replay a batch."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, batch_id)

    run(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_with_cleanup),
        folder,
        options,
    )


def run(
    writer: DataStreamWriter,
    folder: Folder,
    options: Intake,
    config: Mapping[str, str] | None = None,
) -> None:
    """Run a query with its checkpoint in `folder`. `config` applies only to this query.

    State is stored on disk in RocksDB unless the session is configured otherwise.
    """
    if options.poll_interval:
        writer = writer.trigger(processingTime=options.poll_interval)
    else:
        writer = writer.trigger(availableNow=True)
    spark = folder.spark
    state_config = {
        key: spark.conf.get(key, value) for key, value in ROCKSDB_STATE_CONFIG.items()
    }
    shuffle_config = {"spark.sql.shuffle.partitions": str(get_partition_count(spark))}
    # A query copies the session's configuration when it starts.
    with _override_config(spark, {**state_config, **shuffle_config, **(config or {})}):
        query = writer.option(
            "checkpointLocation", (folder / "checkpoint").path
        ).start()
    try:
        options.supervise(query)
    finally:
        query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple sinks, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def _override_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    original_config = {key: spark.conf.get(key, None) for key in config}
    try:
        for key, value in config.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
