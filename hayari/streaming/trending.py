"""Streaming trend jobs that publish top-k lists each minute over 1-hour and 5-minute windows.

Posts are counted by arrival time. A tick is published once a post arrives at or after it or, in a
continuously running stream, once the wall clock passes it. Dictionaries can be edited while a job
runs: changes take effect in the next micro-batch, and open windows keep their counts.

With `keep_report`, each tick's report is written to `report` in the work folder, in addition to
any other `sinks`. Each job returns all messages published from its work folder. A job with missing
or invalid settings logs the reason and does not start.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hayari.functions.keywords import Phrases
from hayari.functions.messages import WINDOW_WIDTHS
from hayari.functions.text import STANDARD_RULES
from hayari.functions.tokens import PROFILES, filter_token_surfaces
from hayari.operators.aliases import add_title
from hayari.operators.tokenizer import Tokenizer
from hayari.operators.top_lists import build_top_lists
from hayari.sinks.publishing import Outbox, ReportFileSink, Sink
from hayari.sources.dictionaries import read_lines
from hayari.sources.feed import parse_feed
from hayari.sources.settings import (
    DEFAULT_JOB,
    JobSettings,
    load_job,
    load_job_for_tokens,
)
from hayari.sources.tables import read_table
from hayari.streaming.dictionaries import ReloadingDictionary, TermFinder
from hayari.streaming.ingest import quarantine_bad_lines
from hayari.streaming.runner import (
    CATCH_UP,
    LIVE_STREAM_OPTIONS,
    Intake,
    cached,
    run_batches,
)
from hayari.streaming.ticks import CompletedTicks, TickProcessor, TickHandler
from hayari.workspace import Folder, resolve_job_folder


def serve_trends(
    spark: SparkSession,
    data_dir: str,
    job: str,
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
    intake: Intake = LIVE_STREAM_OPTIONS,
    keep_report: bool = True,
    dictionary_lines: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Run the dictionary-based trend job on wall-clock time until it is stopped.

    `dictionary_lines` loads the current dictionary, for example with `read_dictionary_files`.
    By default, the job's dictionary is read from the table of that name.
    """
    folder = resolve_job_folder(spark, work_dir)
    outbox = _make_outbox(folder, sinks, keep_report)
    if settings := load_job(spark, data_dir, job):
        load_lines = dictionary_lines or partial(
            read_lines, spark, data_dir, settings.dictionary
        )
        posts = read_arrivals(spark, data_dir, intake)
        publish = _make_publish_handler(outbox, settings)
        count_terms(
            posts,
            ReloadingDictionary(load_lines, folder),
            publish,
            folder,
            intake,
            settings.phrases,
        )
    return outbox.messages("distinct_terms")


def trending_titles_stream(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
    intake: Intake = CATCH_UP,
    keep_report: bool = True,
) -> DataFrame:
    """Track a job's keywords in the post stream and publish its top dictionary terms."""
    return serve_trends(spark, data_dir, job, work_dir, sinks, intake, keep_report)


def trending_official_titles_stream(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
    intake: Intake = CATCH_UP,
    keep_report: bool = True,
) -> DataFrame:
    """Publish a job's top titles, aggregating mentions across each title's nicknames and tags.

    Counts are stored per surface form and aliases are reloaded for every micro-batch, so a new
    alias applies retroactively to all open windows. Commas are stripped from titles because they
    delimit the items of a message.
    """
    folder = resolve_job_folder(spark, work_dir)
    outbox = _make_outbox(folder, sinks, keep_report)
    if settings := load_job(spark, data_dir, job):
        dictionary = _make_reloading_dictionary(data_dir, settings, folder)
        publish = _make_publish_handler(outbox, settings)

        def publish_titles(ticks: CompletedTicks) -> None:
            counts_with_titles = add_title(
                ticks.counts, read_table(spark, data_dir, "aliases")
            )
            counts = counts_with_titles.selectExpr(
                "tick", "replace(title, ',') as term", "cnt"
            )
            publish(replace(ticks, counts=counts))

        posts = read_arrivals(spark, data_dir, intake)
        count_terms(posts, dictionary, publish_titles, folder, intake, settings.phrases)
    return outbox.messages("distinct_terms")


def trending_nouns_stream(
    spark: SparkSession,
    data_dir: str,
    job: str = "nouns",
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
    intake: Intake = CATCH_UP,
    keep_report: bool = True,
    profile: str = "nouns",
) -> DataFrame:
    """Publish the top nouns of the analyzed stream, excluding Latin-script words and numbers."""
    folder = resolve_job_folder(spark, work_dir)
    outbox = _make_outbox(folder, sinks, keep_report)
    if settings := load_job_for_tokens(spark, data_dir, job):
        tick_processor = TickProcessor(folder, _make_publish_handler(outbox, settings))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            tracked_terms = when(settings.tracks(), col("terms"))
            tick_processor.add_batch(batch.withColumn("terms", tracked_terms), batch_id)

        # Rows are buffered during keyword matching, so reduce tokens to terms in the streaming
        # query, before they reach the batch handler.
        is_japanese = STANDARD_RULES.accepts(col("text"))
        posts = intake.read(spark, data_dir, "analyzed_posts").select(
            col("received_at").alias("time"),
            when(is_japanese, col("text")).alias("text"),
            when(is_japanese, filter_token_surfaces("tokens", PROFILES[profile])).alias(
                "terms"
            ),
        )
        run_batches(posts, process_batch, folder, intake)
    return outbox.messages("distinct_terms")


def trending_nouns_with_english_stream(
    spark: SparkSession,
    data_dir: str,
    job: str = "nouns_english",
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
    intake: Intake = CATCH_UP,
    keep_report: bool = True,
) -> DataFrame:
    """Publish the top nouns of the analyzed stream, including Latin-script words and numbers."""
    return trending_nouns_stream(
        spark,
        data_dir,
        job,
        work_dir,
        sinks,
        intake,
        keep_report,
        profile="nouns_with_english",
    )


def trending_open_vocabulary_stream(
    spark: SparkSession,
    data_dir: str,
    jobs: Sequence[str] = ("nouns", "nouns_english"),
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
    intake: Intake = CATCH_UP,
    keep_report: bool = True,
) -> DataFrame:
    """Tokenize raw posts as they arrive and publish each job's top nouns, including unseen names.

    An out-of-vocabulary run of characters in one script may be inferred to be a noun. All jobs
    share one read of the stream; each has its own keywords, dictionary, profile and list length.
    """
    folder = resolve_job_folder(spark, work_dir)
    outbox = _make_outbox(folder, sinks, keep_report)

    def make_noun_finder(profile: str, entries: DataFrame) -> TermFinder:
        tokenizer = Tokenizer(read_table(spark, data_dir, "lexicon"), entries)
        return tokenizer.noun_finder(PROFILES[profile], guess_names=True)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as posts:
            for phrases, finder, tick_processor in pipelines:
                tick_processor.add_batch(finder.with_terms(posts, phrases), batch_id)

    pipelines = []
    with ExitStack() as stack:
        for settings in filter(None, (load_job(spark, data_dir, job) for job in jobs)):
            job_folder = folder / f"job={settings.job}"
            load_lines = partial(read_lines, spark, data_dir, settings.dictionary)
            finder = ReloadingDictionary(
                load_lines, job_folder, partial(make_noun_finder, settings.profile)
            )
            stack.callback(finder.close)
            publish = _make_publish_handler(
                outbox, settings, batch_prefix=f"{settings.job}-"
            )
            pipelines.append(
                (settings.phrases, finder, TickProcessor(job_folder, publish))
            )
        if pipelines:
            run_batches(
                read_arrivals(spark, data_dir, intake), process_batch, folder, intake
            )
    messages = outbox.messages("distinct_terms", "job")
    return messages.select("job", *messages.columns[:-1])


def trending_from_raw_feed(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
    intake: Intake = CATCH_UP,
    keep_report: bool = True,
) -> DataFrame:
    """Publish the top dictionary terms directly from the JSON feed.

    Every line advances stream time. Malformed lines are written to `quarantine` in the work folder.
    """
    folder = resolve_job_folder(spark, work_dir)
    outbox = _make_outbox(folder, sinks, keep_report)
    if settings := load_job(spark, data_dir, job):
        tick_processor = TickProcessor(folder, _make_publish_handler(outbox, settings))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch) as lines:
                quarantine_bad_lines(lines, folder, batch_id)
                text_expr = "if(kind = 'status', text, null) as text"
                posts = lines.selectExpr("received_at as time", text_expr)
                tick_processor.add_batch(
                    dictionary.with_terms(posts, settings.phrases), batch_id
                )

        feed = parse_feed(intake.read_texts(spark, data_dir, "feed_lines"))
        projected_feed = feed.select(
            "line_id", "received_at", "payload", "kind", "text"
        )
        with closing(
            _make_reloading_dictionary(data_dir, settings, folder)
        ) as dictionary:
            run_batches(projected_feed, process_batch, folder, intake)
    return outbox.messages()


def trending_dictionary_switch(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    next_job: str = "next_season",
    switch_at: datetime = datetime(2025, 6, 30, 15, tzinfo=UTC),
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
) -> DataFrame:
    """Switch seasons on a minute boundary: finish one job's ticks, then start the next job.

    Both publish to the same outbox and sinks, but share no state: each has its own checkpoint and
    windows, and reads only the texts of its own season.
    """
    folder = resolve_job_folder(spark, work_dir)
    outbox = Outbox(folder, sinks)
    is_before_switch = col("time") < switch_at
    for season, job_name, in_season in (
        ("before", job, is_before_switch),
        ("after", next_job, ~is_before_switch),
    ):
        if settings := load_job(spark, data_dir, job_name):
            # Posts from the other season are not counted, but advance stream time to `switch_at`.
            arrival_times = CATCH_UP.read(spark, data_dir, "posts").selectExpr(
                "received_at as time"
            )
            heartbeats = arrival_times.filter(~in_season).select(
                lit(switch_at), lit(None)
            )
            posts = (
                read_arrivals(spark, data_dir, CATCH_UP)
                .filter(in_season)
                .union(heartbeats)
            )
            dictionary = _make_reloading_dictionary(data_dir, settings, folder)
            publish = _make_publish_handler(outbox, settings, batch_prefix=f"{season}-")
            count_terms(
                posts, dictionary, publish, folder / season, CATCH_UP, settings.phrases
            )
    return outbox.messages("job")


def read_arrivals(spark: SparkSession, data_dir: str, intake: Intake) -> DataFrame:
    """Read the post stream with columns `time` (arrival time) and `text`."""
    return intake.read_texts(spark, data_dir, "posts").selectExpr(
        "received_at as time", "text"
    )


def count_terms(
    posts: DataFrame,
    finder: TermFinder,
    tick_handler: TickHandler,
    folder: Folder,
    intake: Intake,
    phrases: Phrases = (),
) -> None:
    """Count terms in a (`time`, `text`) stream, pass ticks to `tick_handler` and close `finder`."""
    tick_processor = TickProcessor(folder, tick_handler)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tick_processor.add_batch(finder.with_terms(batch, phrases), batch_id)

    with closing(finder):
        run_batches(posts, process_batch, folder, intake)


def _make_reloading_dictionary(
    data_dir: str, settings: JobSettings, folder: Folder
) -> ReloadingDictionary:
    return ReloadingDictionary(
        partial(read_lines, folder.spark, data_dir, settings.dictionary), folder
    )


def _make_outbox(folder: Folder, sinks: Sequence[Sink], keep_report: bool) -> Outbox:
    report_sink = ReportFileSink((folder / "report").path)
    return Outbox(folder, [*sinks, report_sink] if keep_report else sinks)


def _make_publish_handler(
    outbox: Outbox, settings: JobSettings, batch_prefix: str = ""
) -> TickHandler:
    def publish(ticks: CompletedTicks) -> None:
        top_lists = build_top_lists(
            ticks.windows(WINDOW_WIDTHS), ticks.grid(), settings.k
        )
        outbox.publish(top_lists, settings.job, f"{batch_prefix}{ticks.batch_id}")

    return publish
