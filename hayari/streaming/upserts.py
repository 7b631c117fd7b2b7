"""Streaming upserts whose results do not depend on the order in which rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, struct

from hayari.functions.messages import decode_items, is_readable
from hayari.operators.terms import noun_occurrences
from hayari.sinks.tables import UpsertTable
from hayari.streaming.runner import CATCH_UP, Intake, run_batches
from hayari.workspace import resolve_job_folder

TOTALS_SCHEMA = "term string, cnt bigint, first_seen timestamp, last_seen timestamp"
LATEST_SCHEMA = (
    "sender_id bigint, topic string,"
    " message struct<sent_at timestamp, message_id bigint, value string>"
)


def stream_running_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Maintain each noun's running total in the `totals` table in the work folder.

    The totals are held in Spark's state store, and each micro-batch upserts only changed rows.
    """
    folder = resolve_job_folder(spark, work_dir)
    table = UpsertTable(folder / "totals", TOTALS_SCHEMA, _merge_running_totals)
    totals = (
        noun_occurrences(intake.read(spark, data_dir, "analyzed_posts"))
        .groupBy("term")
        .agg(
            count("*").alias("cnt"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    run_batches(totals, table.merge, folder, intake, output_mode="update")
    return table.read()


def _merge_running_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("term").agg(
        F.max("cnt").alias("cnt"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def latest_ranking_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Upsert the latest top list per sender and topic into the `latest` table in the work folder.

    Each list is stored as one row, so a newer list replaces all previous ranks. An empty list is
    retained as a tombstone, so older messages that arrive late are ignored.
    """
    folder = resolve_job_folder(spark, work_dir)
    table = UpsertTable(folder / "latest", LATEST_SCHEMA, _get_latest_messages)
    messages = intake.read(spark, data_dir, "topic_messages").filter(
        is_readable(col("value"))
    )
    top_lists = messages.select(
        "sender_id", "topic", struct("sent_at", "message_id", "value").alias("message")
    )
    run_batches(top_lists, table.merge, folder, intake)
    exploded_items = posexplode(decode_items("message.value")).alias("at", "item")
    items = table.read().select("*", exploded_items)
    return items.selectExpr(
        "sender_id", "topic", "at + 1 as rank", "item.*", "message.sent_at"
    )


def _get_latest_messages(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sender_id", "topic").agg(F.max("message").alias("message"))
