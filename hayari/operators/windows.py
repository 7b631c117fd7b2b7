"""Sliding windows with a one-minute slide: counts, distinct counts and top-k lists per tick.

Exploding each occurrence into every window that contains it would multiply the data by the width.
Instead, occurrences are pre-aggregated per minute. Each count maps to the *interval* of ticks
whose windows include it, and a running sum over a term's interval endpoints yields *spans* of
ticks with a constant count. Spans are exploded into ticks only at the end, and for top lists
only if they are top-k candidates, so the cost is nearly independent of the width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    nth_value,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from hayari.functions.clock import MINUTES_PER_DAY, MINUTES_PER_HOUR, tick_after
from hayari.operators.ranking import order_by_count_desc, top_k
from hayari.session import get_partition_count

INTERVAL = ("width_minutes", "first_tick", "last_tick")

# Each time block gets one hash bucket of terms (`lane`) per this many tasks. More buckets reduce
# skew in peak hours, while fewer let each bucket prune more terms locally.
TASKS_PER_LANE = 4


def minute_counts(
    occurrences: DataFrame,
    time_col: Column | str = "received_at",
    keys: Sequence[str] = ("term",),
) -> DataFrame:
    """Count rows per key and minute as `cnt`. Each minute is identified by its ending `tick`."""
    return occurrences.groupBy(tick_after(time_col).alias("tick"), *keys).agg(
        count("*").alias("cnt")
    )


def build_tick_grid(df: DataFrame, time_col: Column | str = "received_at") -> DataFrame:
    """Generate every `tick` from the first after the earliest row to the first after the latest."""
    return (
        df.agg(
            tick_after(F.min(time_col)).alias("first"),
            tick_after(F.max(time_col)).alias("last"),
        )
        .selectExpr(
            f"explode(sequence(first, last, {MINUTES_PER_DAY}L)) as start", "last"
        )
        .repartition("start")
        .selectExpr(
            f"explode(sequence(start, least(start + {MINUTES_PER_DAY - 1}, last))) as tick"
        )
    )


def explode_widths(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Replicate each row once per window width, adding the `width_minutes` column."""
    return df.withColumn("width_minutes", explode(lit(list(widths))))


def build_count_intervals(counts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Replace each row's `tick` with the interval of ticks whose windows contain that minute."""
    bounds = {"first_tick": col("tick"), "last_tick": expr("tick + width_minutes - 1")}
    return explode_widths(counts, widths).withColumns(bounds).drop("tick")


def build_distinct_intervals(
    df: DataFrame, width: int, key: str, value_col: str, measure: str
) -> DataFrame:
    """Build intervals whose `measure` sums to each key's distinct count of non-null `value_col`.

    Each value's interval is trimmed to start after its previous one, to avoid double counting.
    """
    deduplicated = df.select(key, value_col, "tick").dropna(subset=value_col).distinct()
    previous_end = (
        lag("tick").over(Window.partitionBy(key, value_col).orderBy("tick")) + width
    )
    intervals = deduplicated.select(
        key,
        lit(width).alias("width_minutes"),
        greatest("tick", previous_end).alias("first_tick"),
        (col("tick") + (width - 1)).alias("last_tick"),
    )
    return intervals.groupBy(key, *INTERVAL).agg(count("*").alias(measure))


def clip(intervals: DataFrame, ticks: range) -> DataFrame:
    """Clip intervals to a non-empty range of ticks, dropping those outside it."""
    bounds = {
        "first_tick": greatest("first_tick", lit(ticks[0])),
        "last_tick": least("last_tick", lit(ticks[-1])),
    }
    return intervals.withColumns(bounds).filter("first_tick <= last_tick")


def explode_ticks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `tick`."""
    ticks = explode(sequence("first_tick", "last_tick"))
    return spans.withColumn("tick", ticks).drop("first_tick", "last_tick")


class SlidingWindows:
    """Sums measures per key, window width and tick.

    `intervals` must contain the `key`, `groups`, `measures` and `INTERVAL` columns. Groups, such
    as the job, are ranked separately. Data is partitioned by time blocks of `block_ticks` ticks
    and by key hash buckets (`lane`) to avoid skew from hot terms and peak hours.
    """

    def __init__(
        self,
        intervals: DataFrame,
        key: str = "term",
        measures: Sequence[str] = ("cnt",),
        groups: Sequence[str] = (),
        block_ticks: int = MINUTES_PER_HOUR,
    ):
        self.groups = list(groups)
        self._key = key
        self._measures = list(measures)
        self._block_ticks = block_ticks
        self._window = [*groups, "width_minutes", "tick"]
        self._lane = [*groups, "width_minutes", "block", "lane"]
        self._spans = self._sum_up(self._deal_out(intervals))

    @classmethod
    def of_counts(
        cls, counts: DataFrame, widths: Sequence[int], groups: Sequence[str] = ()
    ) -> SlidingWindows:
        """Build windows of the given widths from the output of `minute_counts`."""
        # Scale the block size with the width so an interval spans at most about eight blocks.
        block_ticks = max(MINUTES_PER_HOUR, max(widths) // 8)
        return cls(
            build_count_intervals(counts, widths),
            groups=groups,
            block_ticks=block_ticks,
        )

    def spans(self) -> DataFrame:
        """Return the ranges, `first_tick` to `last_tick`, over which a key's sums are constant."""
        return self._spans.drop("block", "lane")

    def top(self, k: int, by: Sequence[str] = ("cnt",)) -> DataFrame:
        """Return each window's top `k` keys with `rank`, ordered by `by` descending, then key."""
        order = [*map(desc, by), asc(self._key)]
        candidates = self._with_chance(k, by[0]).filter("has_chance")
        ranked = top_k(explode_ticks(candidates), self._window, order, k)
        return ranked.drop("block", "lane", "has_chance")

    def lists(self, requested_windows: DataFrame, k: int) -> DataFrame:
        """Compute each window's `distinct_terms` and top `k` keys by `cnt` (`items`) in one pass.

        `requested_windows` identifies windows by groups, width and tick. Empty ones get a row too.
        """
        item = struct(self._key, "cnt").alias("item")
        candidates = collect_list(when(isnotnull("cnt"), struct(-col("cnt"), item)))
        length = least(count("cnt").cast("int"), lit(max(k, 0)))
        return (
            self._lane_leaders(max(k, 1))
            .unionByName(
                requested_windows.withColumn("is_wanted", lit(True)),
                allowMissingColumns=True,
            )
            .groupBy(*self._window)
            .agg(
                bool_or("is_wanted").alias("is_wanted"),
                expr("sum(if(rank = 1, keys_in_lane, 0)) as distinct_terms"),
                F.slice(sort_array(candidates)["item"], 1, length).alias("items"),
            )
            .filter("is_wanted")
            .drop("is_wanted")
        )

    def totals(self) -> DataFrame:
        """Return `distinct_terms` and the sum of each measure for every non-empty window."""
        spans = self._spans.withColumn("distinct_terms", lit(1))
        sums = [F.sum(name).alias(name) for name in ("distinct_terms", *self._measures)]
        per_interval = spans.groupBy(*self.groups, *INTERVAL).agg(*sums)
        return explode_ticks(per_interval).groupBy(*self._window).agg(*sums)

    def _deal_out(self, intervals: DataFrame) -> DataFrame:
        """Replicate each interval to the blocks it overlaps and repartition by block and bucket.

        A block is identified by its first tick.
        """
        block_size = self._block_ticks
        num_partitions = get_partition_count(intervals.sparkSession)
        first_block = f"first_tick - pmod(first_tick, {block_size})"
        return intervals.selectExpr(
            "*",
            f"pmod(xxhash64({self._key}), {max(1, num_partitions // TASKS_PER_LANE)}) as lane",
            f"explode(sequence({first_block}, last_tick, {block_size}L)) as block",
        ).repartition(num_partitions, *self._lane)

    def _sum_up(self, intervals: DataFrame) -> DataFrame:
        """Build spans from a running sum of interval endpoint deltas, with no extra shuffle."""
        partition_cols = [*self._lane, self._key]
        block_end = f"block + {self._block_ticks}"
        deltas = intervals.selectExpr(
            "*",
            "stack(2, greatest(first_tick, block), 1, last_tick + 1, -1) as (tick, sign)",
        ).filter(f"tick < {block_end}")
        tick_window = Window.partitionBy(*partition_cols).orderBy("tick")
        running_window = tick_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        spans = deltas.select(
            *partition_cols,
            col("tick").alias("first_tick"),
            (coalesce(lead("tick").over(tick_window), expr(block_end)) - 1).alias(
                "last_tick"
            ),
            *(
                expr(f"sum(sign * nvl({m}, 0))").over(running_window).alias(m)
                for m in self._measures
            ),
        )
        # When several deltas share a tick, only the last one starts a non-empty span.
        has_positive_measure = " or ".join(f"{name} > 0" for name in self._measures)
        return spans.filter(f"first_tick <= last_tick and ({has_positive_measure})")

    def _with_chance(self, k: int, measure: str) -> DataFrame:
        """Flag top-k candidate spans with `has_chance`. Few qualify in a large vocabulary.

        If k keys in a bucket stay at or above a threshold for an entire block, no span below that
        threshold can be in the top k at any tick of the block.
        """
        key_window = Window.partitionBy(*self._lane, self._key)
        bucket_window = (
            Window.partitionBy(*self._lane)
            .orderBy(desc("low"))
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        ticks_present = F.sum(expr("last_tick - first_tick + 1")).over(key_window)
        starts_full_block = expr("first_tick = block") & (
            ticks_present == self._block_ticks
        )
        return (
            self._spans.withColumn(
                "low", when(starts_full_block, F.min(measure).over(key_window))
            )
            .withColumn("bar", nth_value("low", max(k, 1)).over(bucket_window))
            .withColumn("has_chance", expr(f"bar is null or {measure} >= bar"))
            .drop("low", "bar")
        )

    def _lane_leaders(self, k: int) -> DataFrame:
        """Return the top `k` rows per bucket and tick, with `rank` and `keys_in_lane`.

        Non-candidate spans get a null key and count, so they aggregate into one row ranked last.
        """
        item_cols = [
            when(col("has_chance"), col(name)).alias(name)
            for name in (self._key, "cnt")
        ]
        spans = self._with_chance(k, "cnt").groupBy(
            *self._lane, "first_tick", "last_tick", *item_cols
        )
        rank_window = Window.partitionBy(*self._lane, "tick").orderBy(
            *order_by_count_desc("cnt", self._key)
        )
        bucket_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranking_cols = {
            "rank": row_number().over(rank_window),
            "keys_in_lane": F.sum("keys").over(bucket_window),
        }
        return (
            explode_ticks(spans.count())
            .groupBy(*self._lane, "tick", self._key, "cnt")
            .agg(F.sum("count").alias("keys"))
            .withColumns(ranking_cols)
            .filter(col("rank") <= k)
        )
