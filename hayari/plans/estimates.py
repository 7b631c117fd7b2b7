"""Approximate metrics from mergeable sketches, for feeds with high term or user cardinality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    unix_micros,
)

from hayari.functions.clock import (
    MINUTES_PER_HOUR,
    hour_start,
    tick_after,
    utc_date,
    window_end,
)
from hayari.functions.messages import WINDOW_WIDTHS
from hayari.operators.sketches import (
    HLL_BITS,
    build_count_min_sketch,
    query_count_min_sketch,
    estimate_frequent_minute_counts,
)
from hayari.operators.terms import Dictionary, noun_occurrences
from hayari.operators.windows import SlidingWindows
from hayari.sinks.tables import PartitionedTable
from hayari.sources.dictionaries import read_entries
from hayari.sources.settings import DEFAULT_DICTIONARY, DEFAULT_K
from hayari.sources.tables import read_table
from hayari.streaming.loads import merge_new_rows
from hayari.streaming.runner import CATCH_UP
from hayari.workspace import resolve_job_folder

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

AUTHOR_SKETCH_SCHEMA = "term string, sketch binary, day date"
TERM_SKETCH_SCHEMA = "row int, cell bigint, cnt bigint, day date"


def approx_top_terms(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Estimate the top k nouns per sliding hour, with count error within 0.1% of its mentions."""
    nouns = noun_occurrences(read_table(spark, data_dir, "analyzed_posts"))
    ranked = SlidingWindows.of_counts(
        estimate_frequent_minute_counts(nouns, k), [MINUTES_PER_HOUR]
    ).top(k)
    return ranked.select(window_end(), "rank", "term", col("cnt").alias("est_cnt"))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct noun counts for both window widths from per-minute HyperLogLog sketches."""
    minute_sketches = (
        noun_occurrences(read_table(spark, data_dir, "analyzed_posts"))
        .groupBy(tick_after("received_at").alias("tick"))
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_agg("term", HLL_BITS).alias("sketch"),
        )
    )
    short_width, long_width = sorted(WINDOW_WIDTHS)
    # Build each hour by merging 12 short-window sketches instead of 60 per-minute sketches.
    short_windows = _merge_windows(minute_sketches, 1, short_width)
    windows = short_windows.union(
        _merge_windows(short_windows, short_width, long_width)
    )
    estimate = hll_sketch_estimate("sketch").alias("est_terms")
    return windows.select("width_minutes", window_end(), "occurrences", estimate)


def _merge_windows(
    subwindows: DataFrame, subwindow_width: int, width: int
) -> DataFrame:
    ticks = sequence("tick", col("tick") + (width - 1), lit(subwindow_width))
    return (
        subwindows.withColumn("tick", explode(ticks))
        .groupBy("tick")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn("width_minutes", lit(width))
    )


def approx_term_reach(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    work_dir: str | None = None,
) -> DataFrame:
    """Estimate daily and cumulative distinct authors per term from daily HyperLogLog sketches.

    Sketches are stored in the `author_sketches` table in the work folder. Later runs read only new
    files and merge them into the affected day partitions.
    """
    folder = resolve_job_folder(spark, work_dir)
    table = PartitionedTable(folder / "author_sketches", AUTHOR_SKETCH_SCHEMA, "day")
    matcher = Dictionary(read_entries(spark, data_dir, dictionary))

    def build_daily_sketches(posts: DataFrame) -> DataFrame:
        return (
            matcher.occurrences(posts)
            .groupBy("term", utc_date("received_at").alias("day"))
            .agg(hll_sketch_agg("user_id", HLL_BITS).alias("sketch"))
        )

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("term", "day").agg(
            hll_union_agg("sketch").alias("sketch")
        )

    posts = CATCH_UP.read_texts(spark, data_dir, "posts").select(
        "received_at", "user_id", "text"
    )
    merge_new_rows(
        posts.filter("user_id is not null"),
        folder,
        table,
        build_daily_sketches,
        merge_sketches,
    )
    return estimate_reach_from_sketches(table.read())


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct authors per term for any date range of sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("term").orderBy("day")
    )
    return sketches.select(
        "term",
        "day",
        hll_sketch_estimate("sketch").alias("est_authors"),
        hll_sketch_estimate(cumulative_sketch).alias("est_authors_so_far"),
    )


def approx_term_frequencies(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = "season_3",
    work_dir: str | None = None,
) -> DataFrame:
    """Estimate the daily frequency of dictionary terms from daily count-min sketches.

    Sketches are stored in the `term_sketches` table in the work folder. They are independent of the
    dictionary, so they can be queried for terms that were not tracked at ingestion time. Later runs
    read only new files and merge them into the affected day partitions.
    """
    folder = resolve_job_folder(spark, work_dir)
    table = PartitionedTable(folder / "term_sketches", TERM_SKETCH_SCHEMA, "day")

    def merge_sketches(cells: DataFrame) -> DataFrame:
        return cells.groupBy("day", "row", "cell").agg(F.sum("cnt").alias("cnt"))

    nouns = noun_occurrences(CATCH_UP.read(spark, data_dir, "analyzed_posts"))
    nouns_by_day = nouns.select(utc_date("received_at").alias("day"), "term")
    merge_new_rows(
        nouns_by_day,
        folder,
        table,
        lambda batch: build_count_min_sketch(batch, "day"),
        merge_sketches,
    )
    query_terms = read_entries(spark, data_dir, dictionary).selectExpr(
        "surface as term"
    )
    return query_count_min_sketch(table.read(), "day", query_terms).selectExpr(
        "day", "term", "total as day_total", "estimate as est_cnt"
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of post arrival delay, to help choose a streaming watermark."""
    delay_us = unix_micros("received_at") - unix_micros("ts")
    quantiles = percentile_approx(delay_us, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        read_table(spark, data_dir, "posts")
        .filter("ts is not null")
        .groupBy(hour_start("received_at").alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            count_if(delay_us > 10 * 60 * 1_000_000).alias("over_ten_minutes"),
            F.max(delay_us).alias("max_us"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p95_us"),
            quantiles[2].alias("p99_us"),
        )
    )
