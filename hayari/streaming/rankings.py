"""Streaming jobs that append the windowed results of each completed tick to a table."""

from collections.abc import Sequence
from contextlib import closing
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lag, least, lit, min_by, when

from hayari.functions.clock import MINUTES_PER_HOUR, tick_to_timestamp, window_end
from hayari.functions.messages import WINDOW_WIDTHS
from hayari.functions.tokens import is_title_term
from hayari.operators.terms import Dictionary, tokens_without_features
from hayari.operators.windows import explode_ticks
from hayari.sinks.tables import AppendTable, UpsertTable
from hayari.sources.dictionaries import read_entries, read_lines
from hayari.sources.settings import DEFAULT_DICTIONARY, DEFAULT_K
from hayari.sources.tables import read_stream, repartition_if_small
from hayari.streaming.dictionaries import ReloadingDictionary
from hayari.streaming.runner import CATCH_UP, Intake, cached, run_batches
from hayari.streaming.ticks import CompletedTicks, TickProcessor, TickHandler
from hayari.streaming.trending import count_terms, read_arrivals
from hayari.workspace import resolve_job_folder

RANKING_SCHEMA = "window_end timestamp, rank int, term string, cnt bigint"
ALERT_SCHEMA = (
    "window_end timestamp, term string, rank int, cnt bigint, last_listed timestamp"
)
LISTING_SCHEMA = "term string, tick bigint"


def trending_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    k: int = DEFAULT_K,
    stop_at: datetime = datetime(2025, 7, 1, 12, 23, 30, tzinfo=UTC),
    work_dir: str | None = None,
) -> DataFrame:
    """Simulate a restart: replay the posts up to `stop_at`, stop, then resume with the rest.

    The two runs share only the work directory. The stored `rankings` match those of an
    uninterrupted run.
    """
    folder = resolve_job_folder(spark, work_dir)
    rankings = AppendTable(folder / "rankings", f"width_minutes int, {RANKING_SCHEMA}")
    is_before_stop = col("received_at") < stop_at
    # Stream the table in place as two sources. The source for the later posts matches no files
    # until the second run, by which time the other source has nothing left to read.
    for path_glob in ("_", "*"):
        before_stop = read_stream(spark, data_dir, "posts").filter(is_before_stop)
        after_stop = read_stream(
            spark, data_dir, "posts", pathGlobFilter=path_glob
        ).filter(~is_before_stop)
        posts = before_stop.union(after_stop).selectExpr("received_at as time", "text")
        matcher = Dictionary(read_entries(spark, data_dir, dictionary))
        ranking_handler = _make_ranking_handler(rankings, WINDOW_WIDTHS, k)
        count_terms(
            repartition_if_small(posts, data_dir, "posts"),
            matcher,
            ranking_handler,
            folder,
            CATCH_UP,
        )
    return rankings.read()


def stream_event_time_top_terms(
    spark: SparkSession,
    data_dir: str,
    lateness_minutes: int = 10,
    k: int = DEFAULT_K,
    work_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Rank title terms over a one-hour sliding window by event time, allowing for late posts.

    Lateness is determined by each post's own arrival delay rather than by the watermark, which
    depends on micro-batch boundaries. The watermark only determines when a window is final.
    """
    folder = resolve_job_folder(spark, work_dir)
    rankings = AppendTable(folder / "rankings", RANKING_SCHEMA)
    event_time = least("ts", "received_at")
    is_on_time = col("received_at") <= event_time + expr(
        f"interval {lateness_minutes} minutes"
    )
    posts = intake.read(spark, data_dir, "analyzed_posts").select(
        event_time.alias("time"),
        when(is_on_time, tokens_without_features()).alias("tokens"),
    )
    TickProcessor(folder, _make_ranking_handler(rankings, [MINUTES_PER_HOUR], k)).run(
        posts, intake, is_title_term, lateness_minutes
    )
    return rankings.read()


def stream_dictionary_reload(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    next_dictionary: str = "season_3",
    change_at: datetime = datetime(2025, 7, 1, 12, tzinfo=UTC),
    k: int = DEFAULT_K,
    work_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Rank terms over a one-hour sliding window, switching dictionaries while the stream runs.

    Posts received at or after `change_at` are matched against `next_dictionary`. Both dictionaries
    are checked in every micro-batch, so edits also apply without a restart. Existing counts are
    not recomputed.
    """
    folder = resolve_job_folder(spark, work_dir)
    rankings = AppendTable(folder / "rankings", RANKING_SCHEMA)
    processor = TickProcessor(
        folder, _make_ranking_handler(rankings, [MINUTES_PER_HOUR], k)
    )
    is_before_change = col("time") < change_at

    def open_dictionary(name: str) -> closing[ReloadingDictionary]:
        return closing(
            ReloadingDictionary(partial(read_lines, spark, data_dir, name), folder)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as posts:
            before_change = posts.filter(is_before_change)
            after_change = posts.filter(~is_before_change)
            processor.add_batch(
                old_matcher.with_terms(before_change).union(
                    new_matcher.with_terms(after_change)
                ),
                batch_id,
            )

    with open_dictionary(dictionary) as old_matcher, open_dictionary(
        next_dictionary
    ) as new_matcher:
        run_batches(
            read_arrivals(spark, data_dir, intake), process_batch, folder, intake
        )
    return rankings.read()


def stream_first_delivery_counts(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    work_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Count terms over a five-minute sliding window, ignoring duplicate deliveries of a post.

    A duplicate may arrive at any time, so the state retains every post ID.
    """
    folder = resolve_job_folder(spark, work_dir)
    table = AppendTable(
        folder / "counts", "window_end timestamp, term string, cnt bigint"
    )
    matcher = Dictionary(read_entries(spark, data_dir, dictionary))

    def append_counts(completed: CompletedTicks) -> None:
        counts = explode_ticks(completed.windows([min(WINDOW_WIDTHS)]).spans())
        table.append(counts.select("*", window_end()), completed.batch_id)

    processor = TickProcessor(folder, append_counts)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        processor.add_batch(
            _deduplicate_deliveries(matcher.with_terms(batch)), batch_id
        )

    # Within a batch, `dropDuplicates` keeps an arbitrary delivery of a post rather than the
    # earliest. Use it only to flag first-seen IDs, as separate marker rows.
    posts = intake.read_texts(spark, data_dir, "posts").select(
        "post_id", "received_at", "text"
    )
    new_ids = posts.select("post_id").dropDuplicates().withColumn("is_new", lit(True))
    stream = posts.unionByName(new_ids, allowMissingColumns=True)
    run_batches(stream, process_batch, folder, intake)
    return table.read()


def _deduplicate_deliveries(batch: DataFrame) -> DataFrame:
    """Return `time` and `terms` for each new post's first delivery. Duplicates only advance time."""
    posts = batch.groupBy("post_id").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        when(bool_or("is_new"), min_by("terms", "received_at")).alias("terms"),
    )
    return posts.selectExpr("stack(2, first_at, terms, last_at, null) as (time, terms)")


def stream_top_entry_alerts(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    work_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Emit an alert when a title term enters the hourly top k, with the time it was last ranked."""
    folder = resolve_job_folder(spark, work_dir)
    alerts = AppendTable(folder / "alerts", ALERT_SCHEMA)

    def get_latest_tick_per_term(df: DataFrame) -> DataFrame:
        return df.groupBy("term").agg(F.max("tick").alias("tick"))

    listings = UpsertTable(
        folder / "listings", LISTING_SCHEMA, get_latest_tick_per_term
    )

    def emit_alerts(completed: CompletedTicks) -> None:
        with cached(completed.windows([MINUTES_PER_HOUR]).top(k)) as ranked:
            previous_tick = lag("tick").over(Window.partitionBy("term").orderBy("tick"))
            new_entries = (
                ranked.unionByName(listings.read(), allowMissingColumns=True)
                .withColumn("before", previous_tick)
                .filter("rank is not null and before is distinct from tick - 1")
                .select(
                    "*", window_end(), tick_to_timestamp("before").alias("last_listed")
                )
            )
            # Write alerts first: they must be computed before this batch is upserted into listings.
            alerts.append(new_entries, completed.batch_id)
            listings.merge(ranked, completed.batch_id)

    posts = intake.read(spark, data_dir, "analyzed_posts").select(
        col("received_at").alias("time"), tokens_without_features().alias("tokens")
    )
    processor = TickProcessor(folder, emit_alerts)
    run_batches(posts, partial(processor.add_batch, keep=is_title_term), folder, intake)
    return alerts.read()


def _make_ranking_handler(
    table: AppendTable, widths: Sequence[int], k: int
) -> TickHandler:
    def append_ranking(completed: CompletedTicks) -> None:
        table.append(
            completed.windows(widths).top(k).select("*", window_end()),
            completed.batch_id,
        )

    return append_ranking
