"""Batch trend jobs over stored posts, producing messages for both topics at every tick.

A job with missing or invalid settings logs the reason and publishes nothing.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    struct,
    when,
)

from hayari.functions.clock import tick_to_timestamp, utc_date
from hayari.functions.messages import WINDOW_WIDTHS
from hayari.functions.text import AS_CODED_RULES, STANDARD_RULES, TextRules
from hayari.functions.tokens import PROFILES
from hayari.operators.terms import Dictionary, explode_terms, add_matches_by_dictionary
from hayari.operators.tokenizer import Tokenizer
from hayari.operators.top_lists import (
    MESSAGE_SCHEMA,
    format_messages,
    format_report,
    build_top_lists,
)
from hayari.operators.windows import SlidingWindows, minute_counts, build_tick_grid
from hayari.plans.dictionaries import read_occurrences
from hayari.sinks.publishing import Sink
from hayari.sinks.tables import PartitionedTable, create_empty_df, write_table
from hayari.sources.dictionaries import load_entries, read_entries
from hayari.sources.settings import (
    DEFAULT_DICTIONARY,
    DEFAULT_JOB,
    DEFAULT_K,
    load_job,
    load_jobs,
)
from hayari.sources.tables import read_posts, read_table
from hayari.workspace import (
    Folder,
    resolve_job_folder,
    materialize,
    get_next_run_folder,
)


def trending_titles(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
    rules: TextRules = STANDARD_RULES,
) -> DataFrame:
    """Publish the top dictionary terms in a job's tracked posts for every minute of the input."""
    settings = load_job(spark, data_dir, job)
    if settings is None:
        return create_empty_df(spark, MESSAGE_SCHEMA)
    folder = resolve_job_folder(spark, work_dir)
    dictionary = Dictionary(load_entries(data_dir, settings.dictionary, folder))
    posts = dictionary.with_terms(read_posts(spark, data_dir), settings.phrases, rules)
    return _publish(
        _build_top_lists_by_arrival(explode_terms(posts), data_dir, settings.k),
        folder,
        sinks,
    )


def trending_titles_as_coded(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
) -> DataFrame:
    """Run `trending_titles` with a legacy deployment's text rules, typos included, for comparison."""
    return trending_titles(spark, data_dir, job, work_dir, sinks, AS_CODED_RULES)


def trending_nouns_from_text(
    spark: SparkSession,
    data_dir: str,
    job: str = "nouns",
    profile: str = "nouns",
    work_dir: str | None = None,
    sinks: Sequence[Sink] = (),
) -> DataFrame:
    """Tokenize raw posts with the lexicon and publish the top nouns for every minute."""
    settings = load_job(spark, data_dir, job)
    if settings is None:
        return create_empty_df(spark, MESSAGE_SCHEMA)
    folder = resolve_job_folder(spark, work_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    tokenizer = Tokenizer(lexicon, load_entries(data_dir, settings.dictionary, folder))
    noun_finder = tokenizer.noun_finder(PROFILES[profile])
    posts = noun_finder.with_terms(read_posts(spark, data_dir), settings.phrases)
    return _publish(
        _build_top_lists_by_arrival(explode_terms(posts), data_dir, settings.k),
        folder,
        sinks,
    )


def console_report(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the console report for both windows at every tick, one row per line."""
    return format_report(
        _build_top_lists_by_arrival(
            read_occurrences(spark, data_dir, dictionary), data_dir, k
        )
    )


def _build_top_lists_by_arrival(
    occurrences: DataFrame, data_dir: str, k: int
) -> DataFrame:
    ticks = build_tick_grid(read_table(occurrences.sparkSession, data_dir, "posts"))
    return build_top_lists(
        SlidingWindows.of_counts(minute_counts(occurrences), WINDOW_WIDTHS), ticks, k
    )


def _publish(top_lists: DataFrame, folder: Folder, sinks: Sequence[Sink]) -> DataFrame:
    """Store the lists and send them to the sinks, named by content hash so retries are detectable."""
    stored_df = write_table(top_lists, get_next_run_folder(folder) / "lists")
    if sinks:
        [digest] = stored_df.selectExpr("hex(bit_xor(xxhash64(*)))").first()
        for sink in sinks:
            sink(stored_df, f"lists-{digest}")
    return format_messages(stored_df)


def trending_all_settings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all valid dictionary jobs in one scan of the posts, partitioning the output by job.

    Messages are written to `run=<n>/messages/job=<name>` in the work folder.
    """
    jobs = load_jobs(spark, data_dir, col("profile") == "dictionary")
    if not jobs:
        return create_empty_df(spark, f"job string, {MESSAGE_SCHEMA}")
    job_names = lit([job.job for job in jobs])
    dictionaries = lit([job.dictionary for job in jobs])
    entries = read_entries(spark, data_dir, *(job.dictionary for job in jobs))
    posts = add_matches_by_dictionary(read_posts(spark, data_dir), entries)
    job_matches = (
        posts.filter("size(matches) > 0")
        .withColumn("trackers", array(*(when(job.tracks(), job.job) for job in jobs)))
        .select("received_at", "trackers", inline("matches"))
        .select("*", posexplode("trackers").alias("job_no", "job"))
        .filter(isnotnull("job") & (dictionaries[col("job_no")] == col("dict")))
    )
    counts = minute_counts(explode_terms(job_matches), keys=["job", "term"])
    ticks = build_tick_grid(read_table(spark, data_dir, "posts")).withColumn(
        "job", explode(job_names)
    )
    k_values = [max(job.k, 0) for job in jobs]
    top_lists = build_top_lists(
        SlidingWindows.of_counts(counts, WINDOW_WIDTHS, ["job"]), ticks, max(k_values)
    )
    job_k = map_from_arrays(job_names, lit(k_values))[col("job")]
    messages = format_messages(
        top_lists.withColumn("items", F.slice("items", 1, job_k)), "job"
    )
    stored_df = write_table(
        messages,
        get_next_run_folder(resolve_job_folder(spark, work_dir)) / "messages",
        ["job"],
    )
    # Spark reads an empty-string partition value back as null.
    return stored_df.fillna({"job": ""}).select("job", "topic", "window_end", "value")


def trending_titles_backfill(
    spark: SparkSession,
    data_dir: str,
    job: str = DEFAULT_JOB,
    days: Sequence[date] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill the message history by event time, deduplicating posts by `post_id`.

    The history is the `messages` table in the work folder, partitioned by the tick's UTC date.
    If `days` is given, only those days are rebuilt, and text is read only for posts in their windows.
    """
    folder = resolve_job_folder(spark, work_dir)
    history = PartitionedTable(
        folder / "messages", f"{MESSAGE_SCHEMA}, day date", "day"
    )
    settings = load_job(spark, data_dir, job)
    if settings is None:
        return history.read()
    dictionary = Dictionary(read_entries(spark, data_dir, settings.dictionary))
    posts = read_posts(spark, data_dir)
    is_in_range = reduce(or_, map(_is_in_day_windows, days)) if days else lit(True)
    # Out-of-range rows are still needed to find each post's first delivery and bound the tick grid.
    deliveries = dictionary.with_terms(
        posts.filter(is_in_range), settings.phrases
    ).unionByName(posts.filter(~is_in_range), allowMissingColumns=True)
    delivery = struct(coalesce("ts", "received_at").alias("time"), "terms")
    first_deliveries = deliveries.groupBy("post_id").agg(
        min_by(delivery, "received_at").alias("first")
    )
    occurrences = first_deliveries.select(
        "first.time", explode_outer("first.terms").alias("term")
    )
    counts = materialize(minute_counts(occurrences, "time"))
    ticks = build_tick_grid(counts, tick_to_timestamp(col("tick") - 1))
    top_lists = build_top_lists(
        SlidingWindows.of_counts(counts.dropna(), WINDOW_WIDTHS), ticks, settings.k
    )
    messages = format_messages(top_lists).withColumn("day", utc_date("window_end"))
    history.replace(
        messages.filter(col("day").isin(*days)) if days else messages, "backfill"
    )
    return history.read()


def _is_in_day_windows(day: date) -> Column:
    """Build a pushdown-compatible predicate for posts in any window that ends on `day`."""
    midnight = datetime.combine(day, time(), UTC)
    start = midnight - timedelta(minutes=max(WINDOW_WIDTHS))
    end = midnight + timedelta(days=1)
    event_time = col("ts")
    arrival_time = col("received_at")
    return (event_time.isNotNull() & event_time.between(start, end)) | (
        event_time.isNull() & arrival_time.between(start, end)
    )
