"""Publish top lists by writing them once to an outbox, then fanning out to the sinks."""

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, lit, struct, unix_seconds

from hayari.operators.top_lists import TOP_LIST_SCHEMA, format_messages, format_report
from hayari.sinks.tables import AppendTable, write_staged
from hayari.workspace import Folder

# A sink takes top lists and a batch name that is stable across retries.
Sink = Callable[[DataFrame, str], None]


class Outbox:
    """An append-only table of a job's published top lists, stored in the `lists` folder.

    Sinks receive the stored batch, so a batch replayed after a crash is delivered with
    identical content.
    """

    def __init__(self, folder: Folder, sinks: Sequence[Sink] = ()):
        self._table = AppendTable(folder / "lists", f"job string, {TOP_LIST_SCHEMA}")
        self._sinks = sinks

    def publish(self, top_lists: DataFrame, job: str, batch_name: str) -> None:
        self._table.append(top_lists.withColumn("job", lit(job)), batch_name)
        for sink in self._sinks:
            sink(self._table.read(batch_name), batch_name)

    def messages(self, *extra_columns: str) -> DataFrame:
        """Return all published lists as messages, optionally with `job` or `distinct_terms`."""
        return format_messages(self._table.read(), *extra_columns)


@dataclass(frozen=True)
class KafkaSink:
    """Sends each top list to its Kafka topic as an unkeyed record, in tick order.

    Requires Spark's Kafka connector. Delivery is at least once: a crash right after sending
    replays the batch. Consumers can deduplicate on the `window_end` header.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=lambda: {"kafka.acks": "1"})
    writer_format: str = "kafka"

    def __call__(self, top_lists: DataFrame, batch_name: str) -> None:
        epoch_seconds = unix_seconds("window_end").cast("string").cast("binary")
        header = struct(lit("window_end").alias("key"), epoch_seconds.alias("value"))
        # One task per topic preserves ordering; it sends only one message per minute of the batch.
        records = (
            format_messages(top_lists)
            .repartition("topic")
            .sortWithinPartitions("window_end")
            .select("topic", "value", array(header).alias("headers"))
        )
        options = {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
        records.write.format(self.writer_format).options(**options).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class MessageFiles:
    """Writes messages under `path` in any Spark file format, exactly once per batch."""

    path: str
    file_format: str = "parquet"

    def __call__(self, top_lists: DataFrame, batch_name: str) -> None:
        _write_batch_if_absent(
            format_messages(top_lists), self.path, batch_name, self.file_format
        )


@dataclass(frozen=True)
class ReportFileSink:
    """Writes each tick's report under `path` as plain text, exactly once per batch."""

    path: str

    def __call__(self, top_lists: DataFrame, batch_name: str) -> None:
        _write_batch_if_absent(
            _format_report_text(top_lists), self.path, batch_name, "text"
        )


@dataclass(frozen=True)
class ConsoleReportSink:
    """Prints each tick's report: the distinct term count and the top list."""

    out: TextIO | None = None

    def __call__(self, top_lists: DataFrame, batch_name: str) -> None:
        out = self.out or sys.stdout
        for row in _format_report_text(top_lists).toLocalIterator():
            print(row.line, file=out)
        out.flush()


def _format_report_text(top_lists: DataFrame) -> DataFrame:
    return format_report(top_lists.orderBy("window_end", desc("width_minutes"))).select(
        "line"
    )


def _write_batch_if_absent(
    df: DataFrame, path: str, batch_name: str, file_format: str
) -> None:
    folder = Folder(df.sparkSession, path)
    target = folder / f"batch={batch_name}"
    if not target.exists():
        write_staged(df, folder, file_format=file_format).move_to(target)
