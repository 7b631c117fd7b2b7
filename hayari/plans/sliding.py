"""Counts and rankings over arrival-time sliding windows with a one-minute slide interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, lit, when

from hayari.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    tick_after,
    tick_to_timestamp,
    window_end,
)
from hayari.functions.messages import WINDOW_WIDTHS
from hayari.operators.ranking import exact_ratio, top_k
from hayari.operators.runs import group_by_run
from hayari.operators.terms import noun_occurrences, title_occurrences
from hayari.operators.windows import (
    SlidingWindows,
    build_count_intervals,
    build_distinct_intervals,
    explode_ticks,
    minute_counts,
    build_tick_grid,
    explode_widths,
)
from hayari.plans.dictionaries import read_occurrences
from hayari.sources.settings import DEFAULT_DICTIONARY, DEFAULT_K
from hayari.sources.tables import read_table
from hayari.workspace import materialize

SHORT_WIDTH = min(WINDOW_WIDTHS)


def sliding_counts_1h(
    spark: SparkSession, data_dir: str, dictionary: str = DEFAULT_DICTIONARY
) -> DataFrame:
    """Count each dictionary term over a one-hour window that slides every minute."""
    return _compute_window_counts(
        read_occurrences(spark, data_dir, dictionary), MINUTES_PER_HOUR
    )


def sliding_counts_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each noun over a five-minute window that slides every minute."""
    return _compute_window_counts(
        noun_occurrences(read_table(spark, data_dir, "analyzed_posts")), SHORT_WIDTH
    )


def _compute_window_counts(occurrences: DataFrame, width: int) -> DataFrame:
    windows = SlidingWindows.of_counts(minute_counts(occurrences), [width])
    return explode_ticks(windows.spans()).select(window_end(), "term", "cnt")


def distinct_terms_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct noun and mention counts for both window widths at every tick."""
    posts = read_table(spark, data_dir, "analyzed_posts")
    totals = SlidingWindows.of_counts(
        minute_counts(noun_occurrences(posts)), WINDOW_WIDTHS
    ).totals()
    return (
        explode_widths(build_tick_grid(posts), WINDOW_WIDTHS)
        .join(totals, ["width_minutes", "tick"], "left")
        .fillna(0)
        .select(
            "width_minutes",
            window_end(),
            "distinct_terms",
            col("cnt").alias("occurrences"),
        )
    )


def top_terms_per_window(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Rank the most frequent nouns in each one-hour and five-minute window."""
    counts = minute_counts(
        noun_occurrences(read_table(spark, data_dir, "analyzed_posts"))
    )
    ranked = SlidingWindows.of_counts(counts, WINDOW_WIDTHS).top(k)
    return ranked.select("width_minutes", window_end(), "rank", "term", "cnt")


def top_terms_sliding_day(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Rank the most frequent title terms of the last 24 hours, at every tick of the feed."""
    posts = read_table(spark, data_dir, "analyzed_posts")
    last_tick = posts.agg(tick_after(F.max("received_at"))).scalar()
    ranked = SlidingWindows.of_counts(
        minute_counts(title_occurrences(posts)), [MINUTES_PER_DAY]
    ).top(k)
    return ranked.filter(col("tick") <= last_tick).select(
        window_end(), "rank", "term", "cnt"
    )


def top_terms_by_authors(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Rank terms per sliding hour by distinct authors, so a single bot cannot inflate a rank."""
    occurrences = read_occurrences(spark, data_dir, dictionary)
    mentions = materialize(
        occurrences.select(
            tick_after("received_at").alias("tick"), "term", "user_id", "post_id"
        )
    )
    mention_counts = mentions.groupBy("tick", "term").agg(count("*").alias("cnt"))
    intervals = build_count_intervals(mention_counts, [MINUTES_PER_HOUR])
    for id_col, measure in (("user_id", "authors"), ("post_id", "posts")):
        distinct_intervals = build_distinct_intervals(
            mentions, MINUTES_PER_HOUR, "term", id_col, measure
        )
        intervals = intervals.unionByName(distinct_intervals, allowMissingColumns=True)
    measures = ["authors", "posts", "cnt"]
    ranked = SlidingWindows(intervals, measures=measures).top(
        k, by=["authors", "posts"]
    )
    return ranked.select(window_end(), "rank", "term", *measures)


def rising_terms(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Rank the fastest-rising title terms every minute.

    The score is the count of the last five minutes divided by a baseline: the mean five-minute
    count of the preceding 55 minutes, plus one. The smoothing keeps a single mention of a new term
    from dominating the ranking.
    """
    counts = minute_counts(
        title_occurrences(read_table(spark, data_dir, "analyzed_posts"))
    )
    # Compute both counts as measures of one hourly window to avoid joining two windows.
    intervals = build_count_intervals(counts, WINDOW_WIDTHS).withColumns(
        {
            "cnt_5m": when(col("width_minutes") == SHORT_WIDTH, col("cnt")),
            "cnt_1h": when(col("width_minutes") == MINUTES_PER_HOUR, col("cnt")),
            "width_minutes": lit(MINUTES_PER_HOUR),
        }
    )
    spans = (
        SlidingWindows(intervals, measures=["cnt_5m", "cnt_1h"])
        .spans()
        .filter("cnt_5m > 0")
    )
    baseline_periods = MINUTES_PER_HOUR // SHORT_WIDTH - 1
    recent = baseline_periods * col("cnt_5m")
    baseline = col("cnt_1h") - col("cnt_5m") + baseline_periods
    scored = spans.withColumns(
        {"score": recent / baseline, "exact": exact_ratio(recent, baseline)}
    )
    ranked = top_k(explode_ticks(scored), ["tick"], [desc("exact"), asc("term")], k)
    return ranked.select(window_end(), "rank", "term", "cnt_5m", "cnt_1h", "score")


def term_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each title term first reached its peak count, for both window widths."""
    counts = minute_counts(
        title_occurrences(read_table(spark, data_dir, "analyzed_posts"))
    )
    peaks = (
        SlidingWindows.of_counts(counts, WINDOW_WIDTHS)
        .spans()
        .groupBy("term", "width_minutes")
        .agg(
            expr("min_by(first_tick, (-cnt, first_tick)) as tick"),
            F.max("cnt").alias("peak_cnt"),
            # Each mention is counted in `width_minutes` overlapping windows.
            expr(
                "sum(cnt * (last_tick - first_tick + 1)) div width_minutes as total_cnt"
            ),
        )
    )
    return peaks.select("term", "width_minutes", window_end(), "peak_cnt", "total_cnt")


def empty_window_spans(
    spark: SparkSession, data_dir: str, dictionary: str = DEFAULT_DICTIONARY
) -> DataFrame:
    """List the time ranges where a topic has only empty messages, due to outages or inactivity."""
    active_minutes = minute_counts(
        read_occurrences(spark, data_dir, dictionary), keys=()
    )
    non_empty_windows = explode_ticks(
        build_count_intervals(active_minutes, WINDOW_WIDTHS)
    )
    ticks = explode_widths(
        build_tick_grid(read_table(spark, data_dir, "posts")), WINDOW_WIDTHS
    )
    empty_windows = ticks.join(
        non_empty_windows.select(*ticks.columns).distinct(), ticks.columns, "left_anti"
    )
    return (
        group_by_run(empty_windows, ["width_minutes"], "tick")
        .agg(
            tick_to_timestamp(F.min("tick")).alias("first_tick"),
            tick_to_timestamp(F.max("tick")).alias("last_tick"),
            count("*").alias("ticks"),
        )
        .drop("run")
    )
