"""Per-minute term count tables that can later be aggregated over any window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from hayari.functions.clock import (
    MINUTES_PER_HOUR,
    hour_start,
    to_epoch_minute,
    tick_after,
    tick_to_timestamp,
    utc_date,
)
from hayari.functions.tokens import is_noun_term
from hayari.operators.terms import Dictionary, explode_terms_outer
from hayari.sinks.tables import PartitionedTable
from hayari.sources.dictionaries import read_entries
from hayari.sources.settings import DEFAULT_DICTIONARY
from hayari.streaming.loads import merge_new_rows
from hayari.streaming.runner import CATCH_UP
from hayari.workspace import resolve_job_folder

MINUTE_SCHEMA = "minute_end timestamp, term string, cnt bigint, last_received_at timestamp, day date"
PERIOD_SCHEMA = (
    "period_start timestamp, term string, period_minutes int, cnt bigint, day date"
)


def minute_counts_upsert(
    spark: SparkSession,
    data_dir: str,
    dictionary: str = DEFAULT_DICTIONARY,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert term counts per event-time minute, updating past minutes as late posts arrive.

    Counts are stored in the `minute_counts` table in the work folder. New files are loaded by
    arrival day, and each load rewrites only the event-date partitions of its posts.
    """
    folder = resolve_job_folder(spark, work_dir)
    table = PartitionedTable(folder / "minute_counts", MINUTE_SCHEMA, "day")
    matcher = Dictionary(read_entries(spark, data_dir, dictionary))

    def count_terms_per_minute(posts: DataFrame) -> DataFrame:
        return (
            matcher.occurrences(posts)
            .groupBy(
                utc_date("received_at").alias("load_day"),
                tick_to_timestamp(tick_after(coalesce("ts", "received_at"))).alias(
                    "minute_end"
                ),
                "term",
            )
            .agg(
                count("*").alias("cnt"), F.max("received_at").alias("last_received_at")
            )
            .withColumn("day", utc_date("minute_end"))
        )

    stream = CATCH_UP.read_texts(spark, data_dir, "posts").select(
        "ts", "received_at", "text"
    )
    merge_new_rows(
        stream, folder, table, count_terms_per_minute, _aggregate_minute_counts
    )
    return table.read().drop("day")


def _aggregate_minute_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "minute_end", "term").agg(
        F.sum("cnt").alias("cnt"), F.max("last_received_at").alias("last_received_at")
    )


def counts_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store per-minute noun counts, then roll up all but the latest day to hourly counts.

    Counts are stored in the `counts` table in the work folder. Later runs read only new files and
    rewrite only the day partitions that have new data or are no longer the latest.
    """
    folder = resolve_job_folder(spark, work_dir)
    table = PartitionedTable(folder / "counts", PERIOD_SCHEMA, "day")
    posts = CATCH_UP.read(spark, data_dir, "analyzed_posts").select(
        "received_at", "tokens"
    )
    # Keep rows with a null term so that a day without nouns can still be the latest partition.
    mentions = explode_terms_outer(posts, is_noun_term)
    merge_new_rows(mentions, folder, table, _to_minute_rows, _aggregate_period_counts)
    compact_days(table, table.partitions()[:-1])
    return table.read().filter("term is not null").drop("day")


def compact_days(table: PartitionedTable, days: list[str]) -> None:
    """Atomically replace the per-minute rows of the given day partitions with hourly rollups."""
    if pending_days := [day for day in days if table.written_by(day) != "hours"]:
        hourly_cols = {
            "period_start": hour_start("period_start"),
            "period_minutes": lit(MINUTES_PER_HOUR),
        }
        table.replace(
            _aggregate_period_counts(table.read(pending_days).withColumns(hourly_cols)),
            "hours",
        )


def _to_minute_rows(mentions: DataFrame) -> DataFrame:
    return mentions.withColumns(
        {
            "day": utc_date("received_at"),
            "period_start": tick_to_timestamp(to_epoch_minute("received_at")),
            "period_minutes": lit(1),
            "cnt": lit(1),
        }
    )


def _aggregate_period_counts(rows: DataFrame) -> DataFrame:
    periods = rows.groupBy("day", "period_start", "term", "period_minutes")
    return periods.agg(F.sum("cnt").alias("cnt"))
