"""Aggregate a stream of posts into completed ticks, emitting each tick exactly once.

Each post has a `time` and an array of `terms` or `tokens`. Posts without any must not be filtered
out, because they also advance time.

The state holds one count per term and minute. One per term and window would take 65 times as many
rows. The counts are written to a table, and the windows for new ticks are summed from its last
hour using the same operators as the batch jobs.

A tick must be published even if its window is empty, but an aggregation emits no rows for empty
windows. Each post therefore also emits a heartbeat (`pulse` in column and field names): a null-term
row in the latest minute known to be complete given that post. The latest heartbeat determines how
far the ticks have advanced.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when, window

from hayari.functions.clock import to_epoch_minute
from hayari.functions.messages import WINDOW_WIDTHS
from hayari.functions.tokens import TokenPredicate
from hayari.operators.terms import explode_terms_outer
from hayari.operators.windows import (
    SlidingWindows,
    clip,
    build_count_intervals,
    minute_counts,
)
from hayari.sinks.tables import drain_batch, write_staged
from hayari.streaming.runner import Intake, run_batches
from hayari.workspace import Folder, OwnFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompletedTicks:
    """The ticks completed by a micro-batch, with all the minute counts their windows cover."""

    batch_id: int
    ticks: range
    counts: DataFrame

    def grid(self) -> DataFrame:
        """Return one row per `tick`."""
        return self.counts.sparkSession.range(self.ticks.start, self.ticks.stop).toDF(
            "tick"
        )

    def windows(self, widths: Sequence[int]) -> SlidingWindows:
        """Return the sliding windows that end at these ticks. Widths must not exceed one hour."""
        return SlidingWindows(
            clip(build_count_intervals(self.counts, widths), self.ticks)
        )


TickHandler = Callable[[CompletedTicks], None]


def aggregate_finalized_minutes(
    mentions: DataFrame, lateness_minutes: int = 0
) -> DataFrame:
    """Count mentions and heartbeats per minute, emitting a minute once the watermark passes it."""
    return (
        _with_heartbeats(mentions, lateness_minutes)
        .withWatermark("time", f"{lateness_minutes} minutes")
        .groupBy(window("time", "1 minute"), "term")
        .agg(count("*").alias("cnt"))
        .select(to_epoch_minute("window.end").alias("tick"), "term", "cnt")
    )


def _with_heartbeats(mentions: DataFrame, lateness_minutes: int) -> DataFrame:
    heartbeat_values = f"true, time - interval {lateness_minutes + 1} minutes, null"
    stack_expr = (
        f"stack(2, false, time, term, {heartbeat_values}) as (is_pulse, time, term)"
    )
    return mentions.selectExpr("opens_post", stack_expr).filter(
        "opens_post or not is_pulse"
    )


class _StoredBatch(NamedTuple):
    """A stored batch of minute counts, with the ticks of its earliest and latest heartbeats."""

    batch_id: int
    first_pulse: int
    last_pulse: int

    @property
    def folder_name(self) -> str:
        return f"batch={self.batch_id}_{self.first_pulse}_{self.last_pulse}"


class TickProcessor:
    """Stores a stream's minute counts under `folder` and calls `handler` with each new tick range.

    After a crash, `handler` is called again with the same ticks, counts and batch ID.
    """

    def __init__(self, folder: Folder, handler: TickHandler):
        self._folder = folder
        self._minutes = folder / "minutes"
        self._handle = handler
        batch_names = self._minutes.names("batch=")
        self._batches = [
            _StoredBatch(*map(int, name.split("_"))) for name in batch_names
        ]
        self._written: dict[_StoredBatch, OwnFolder] = {}

    def run(
        self,
        posts: DataFrame,
        options: Intake,
        keep: TokenPredicate,
        lateness_minutes: int,
    ) -> None:
        """Count `tokens` matching `keep` by event time, holding open minutes in the state store.

        Posts that arrive after the watermark has passed their minute are dropped with a warning.
        """
        counts = aggregate_finalized_minutes(
            explode_terms_outer(posts, keep), lateness_minutes
        )
        run_batches(counts, self._add_minutes, self._folder, options)

    def add_batch(
        self, posts: DataFrame, batch_id: int, keep: TokenPredicate | None = None
    ) -> None:
        """Count a micro-batch's `terms` or, if `keep` is given, the `tokens` that match it.

        No posts are dropped. A post that arrives after its tick was emitted is logged as late and
        counted in all later windows that cover its time.
        """
        mentions = _with_heartbeats(
            explode_terms_outer(posts, keep), lateness_minutes=0
        )
        # No watermark delays these rows, so other null-term rows would be mistaken for heartbeats.
        counts = minute_counts(mentions.filter("is_pulse or term is not null"), "time")
        self._add_minutes(counts, batch_id)

    def _add_minutes(self, batch_counts: DataFrame, batch_id: int) -> None:
        previous_heartbeats = [
            stored.last_pulse for stored in self._batches if stored.batch_id < batch_id
        ]
        batch = self._store(
            batch_counts, batch_id, last_tick=max(previous_heartbeats, default=None)
        )
        if batch is None:
            return
        ticks = range(
            max(previous_heartbeats, default=batch.first_pulse) + 1,
            batch.last_pulse + 1,
        )
        if not ticks:
            return
        oldest_minute = ticks.start - max(WINDOW_WIDTHS) + 1
        self._release_before(oldest_minute)
        paths = [
            f"{self._minutes.path}/{stored.folder_name}" for stored in self._batches
        ]
        stored_counts = self._folder.spark.read.schema(batch_counts.schema).parquet(
            *paths
        )
        counts = stored_counts.filter(f"term is not null and tick >= {oldest_minute}")
        self._handle(CompletedTicks(batch_id, ticks, counts))

    def _store(
        self, batch_counts: DataFrame, batch_id: int, last_tick: int | None
    ) -> _StoredBatch | None:
        """Store a batch unless it is empty or already stored."""
        for stored in self._batches:
            if stored.batch_id == batch_id:
                drain_batch(batch_counts)
                return stored
        observation = Observation()
        is_late = isnotnull("term") & (col("tick") <= last_tick)
        observed = batch_counts.observe(
            observation,
            expr("min(if(term is null, tick, null)) as first_pulse"),
            expr("max(if(term is null, tick, null)) as last_pulse"),
            F.sum(when(is_late, col("cnt"))).alias("late"),
        )
        staging_folder = write_staged(observed, self._minutes)
        if observation.get["first_pulse"] is None:
            staging_folder.remove()
            return None
        if num_late := observation.get["late"]:
            log.warning(
                "Batch %d: %d mentions came after their first tick", batch_id, num_late
            )
        batch = _StoredBatch(
            batch_id, observation.get["first_pulse"], observation.get["last_pulse"]
        )
        staging_folder.move_to(self._minutes / batch.folder_name)
        self._batches.append(batch)
        self._written[batch] = staging_folder
        return batch

    def _release_before(self, oldest_minute: int) -> None:
        """Evict batches that no window covers any more, and delete those written by this run."""
        # A batch holds counts up to the minute after its last heartbeat.
        for batch in [
            stored for stored in self._batches if stored.last_pulse + 1 < oldest_minute
        ]:
            self._batches.remove(batch)
            if batch in self._written:
                self._written.pop(batch).remove()
