"""Consumer-side queries that decode, audit and compare published top lists."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    min_by,
    posexplode,
    try_add,
)

from hayari.functions.clock import to_epoch_minute, tick_to_timestamp, window_end
from hayari.functions.messages import decode_items, decode_terms, is_readable
from hayari.operators.ranking import order_by_count_desc, top_k
from hayari.operators.runs import group_by_run
from hayari.sinks.tables import write_table
from hayari.sources.settings import DEFAULT_K
from hayari.sources.tables import read_table
from hayari.workspace import resolve_job_folder, materialize, get_next_run_folder

CHANNEL_KEY = ("sender_id", "topic")


def decode_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode published messages into ranked rows, writing malformed ones to `run=<n>/quarantine`."""
    messages = read_table(spark, data_dir, "topic_messages")
    is_valid = is_readable(col("value"))
    malformed = messages.filter(~is_valid).select("message_id", "value").distinct()
    write_table(
        malformed,
        get_next_run_folder(resolve_job_folder(spark, work_dir)) / "quarantine",
    )
    items = (
        messages.filter(is_valid)
        .distinct()
        .withColumn("tick", to_epoch_minute("sent_at"))
        .select("*", posexplode(decode_items("value")).alias("position", "item"))
    )
    rank = (col("position") + 1).alias("rank")
    return items.select(
        "message_id", rank, *CHANNEL_KEY, window_end(), "item.term", "item.cnt"
    )


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing minutes and resent, empty or invalid messages per sender and topic."""
    value = col("value")
    minute_stats = (
        read_table(spark, data_dir, "topic_messages")
        .select(
            "message_id",
            *CHANNEL_KEY,
            to_epoch_minute("sent_at").alias("tick"),
            (value == "").alias("is_empty"),
            (~is_readable(value)).alias("is_invalid"),
        )
        .distinct()
        .groupBy(*CHANNEL_KEY, "tick")
        .agg(
            count("*").alias("sent"),
            count_if("is_empty").alias("empty"),
            count_if("is_invalid").alias("invalid"),
        )
    )
    previous_tick = lag("tick").over(Window.partitionBy(*CHANNEL_KEY).orderBy("tick"))
    return (
        minute_stats.withColumn(
            "gap", coalesce(col("tick") - previous_tick - 1, lit(0))
        )
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.sum("sent").alias("messages"),
            tick_to_timestamp(F.min("tick")).alias("first_minute"),
            tick_to_timestamp(F.max("tick")).alias("last_minute"),
            F.sum("gap").alias("missing_minutes"),
            F.max("gap").alias("longest_gap"),
            F.sum(col("sent") - 1).alias("resent"),
            F.sum("empty").alias("empty_messages"),
            F.sum("invalid").alias("invalid_messages"),
        )
    )


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that entered, exited or changed rank between consecutive minutes."""
    current_lists = _parse_minute_lists(read_table(spark, data_dir, "topic_messages"))
    previous_lists = current_lists.selectExpr(
        *CHANNEL_KEY, "tick + 1 as tick", "terms as old_terms"
    )
    return (
        current_lists.join(previous_lists, [*CHANNEL_KEY, "tick"])
        .selectExpr("*", "stack(2, true, old_terms, false, terms) as (is_old, list)")
        .select(
            *CHANNEL_KEY, "tick", "is_old", posexplode("list").alias("position", "term")
        )
        .groupBy(*CHANNEL_KEY, "tick", "term")
        .agg(
            expr("min(position + 1) filter (where is_old) as old_rank"),
            expr("min(position + 1) filter (where not is_old) as new_rank"),
        )
        .filter("old_rank is distinct from new_rank")
        .select(*CHANNEL_KEY, window_end(), "term", "old_rank", "new_rank")
    )


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run of consecutive minutes in which a term appears in a published list."""
    term_ranks = (
        _parse_minute_lists(read_table(spark, data_dir, "topic_messages"))
        .select(*CHANNEL_KEY, "tick", posexplode("terms").alias("position", "term"))
        .groupBy(*CHANNEL_KEY, "tick", "term")
        .agg(expr("min(position + 1) as rank"))
    )
    return (
        group_by_run(term_ranks, [*CHANNEL_KEY, "term"], "tick")
        .agg(
            tick_to_timestamp(F.min("tick")).alias("first_minute"),
            tick_to_timestamp(F.max("tick")).alias("last_minute"),
            count("*").alias("minutes"),
            F.min("rank").alias("best_rank"),
            count_if(col("rank") == 1).alias("minutes_at_top"),
        )
        .drop("run")
    )


def combined_ranking(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Aggregate all senders' lists into one ranking per topic and minute.

    Lists are truncated, so a term missing from a list may have a count up to that list's minimum.
    `max_cnt` is the resulting upper bound on the term's total count.
    """
    group_keys = ["topic", "tick"]
    items = (
        _get_first_message_per_minute(read_table(spark, data_dir, "topic_messages"))
        .select(
            *CHANNEL_KEY,
            "tick",
            posexplode(decode_items("value")).alias("position", "item"),
        )
        .groupBy(*CHANNEL_KEY, "tick", "item.term")
        .agg(
            expr("min_by(item.cnt, position) as cnt"),
            expr("min(position) = 0 as opens_list"),
        )
        .withColumn(
            "cutoff", F.min("cnt").over(Window.partitionBy(*CHANNEL_KEY, "tick"))
        )
    )
    term_totals = materialize(
        items.groupBy(*group_keys, "term").agg(
            expr("try_sum(cnt) as cnt"),
            expr("count(*) as senders"),
            expr("try_sum(cnt - cutoff) as above_cutoffs"),
            expr("try_sum(if(opens_list, cutoff, 0)) as opened_cutoffs"),
        )
    )
    cutoffs = term_totals.groupBy(*group_keys).agg(
        expr("try_sum(opened_cutoffs) as all_cutoffs")
    )
    max_cnt = try_add("above_cutoffs", "all_cutoffs").alias("max_cnt")
    ranked = top_k(term_totals, group_keys, order_by_count_desc(), k).join(
        cutoffs, group_keys
    )
    return ranked.select(
        "topic", window_end(), "rank", "term", "cnt", "senders", max_cnt
    )


def _parse_minute_lists(messages: DataFrame) -> DataFrame:
    """Decode `terms` from the first valid message per sender, topic and `tick`."""
    return (
        _get_first_message_per_minute(messages)
        .withColumn("terms", decode_terms("value"))
        .drop("value")
    )


def _get_first_message_per_minute(messages: DataFrame) -> DataFrame:
    return (
        messages.filter(is_readable(col("value")))
        .groupBy(*CHANNEL_KEY, to_epoch_minute("sent_at").alias("tick"))
        .agg(min_by("value", "message_id").alias("value"))
    )
