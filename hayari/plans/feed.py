"""Health metrics and the post archive for the captured feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_sum,
    when,
)

from hayari.functions.clock import hour_start, utc_date
from hayari.sinks.tables import PartitionedTable
from hayari.sources.feed import parse_feed
from hayari.sources.tables import read_table
from hayari.streaming.loads import merge_new_rows
from hayari.streaming.runner import CATCH_UP
from hayari.workspace import resolve_job_folder, materialize_with_metrics

ARCHIVE_SCHEMA = (
    "post_id bigint, is_deleted boolean, deliveries bigint, last_received_at timestamp,"
    " first struct<received_at timestamp, line_id bigint, ts timestamp, user_id bigint,"
    " text string>, day date"
)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed lines per hour and kind, and sum the withheld posts reported by limit notices."""
    return (
        parse_feed(read_table(spark, data_dir, "feed_lines"))
        .groupBy(hour_start("received_at").alias("hour_start"), "kind")
        .agg(
            count("*").alias("line_count"),
            try_sum(when(col("kind") == "limit", col("withheld"))).alias("withheld"),
        )
    )


def post_archive_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the post archive in daily loads, applying deletion notices.

    The `archive` table in the work folder is partitioned by the day each post was first seen. A
    load rewrites an older partition only if it redelivers or deletes one of its posts. A deleted
    post leaves a tombstone (its ID without content) so that later deliveries cannot restore it.
    """
    folder = resolve_job_folder(spark, work_dir)
    archive = PartitionedTable(folder / "archive", ARCHIVE_SCHEMA, "day")
    lines = parse_feed(CATCH_UP.read_texts(spark, data_dir, "feed_lines"))
    notices = lines.filter("kind in ('status', 'deletion')").select(
        coalesce("post_id", "deleted_id").alias("post_id"),
        (col("kind") == "deletion").alias("is_deleted"),
        lit(1).cast("bigint").alias("deliveries"),
        col("received_at").alias("last_received_at"),
        struct("received_at", "line_id", "ts", "user_id", "text").alias("first"),
        utc_date("received_at").alias("day"),
    )
    merge_new_rows(
        notices,
        folder,
        archive,
        partial(_assign_archive_partitions, archive),
        _merge_deliveries,
    )
    return (
        archive.read()
        .filter("not is_deleted")
        .selectExpr(
            "post_id",
            "first.ts",
            "first.user_id",
            "first.text",
            "first.received_at as first_received_at",
            "last_received_at",
            "deliveries",
        )
    )


def _assign_archive_partitions(
    archive: PartitionedTable, notices: DataFrame
) -> DataFrame:
    """Return one row per post and `load_day`, with `day` set to the post's archive partition.

    Archived IDs are scanned once for all loads, and only within the range of the incoming IDs.
    """
    posts, id_range = materialize_with_metrics(
        _merge_deliveries(notices), least=F.min("post_id"), greatest=F.max("post_id")
    )
    archived_posts = archive.read().filter(
        col("post_id").between(id_range["least"], id_range["greatest"])
    )
    first_seen_day = F.min("day").over(Window.partitionBy("post_id"))
    return (
        posts.join(
            archived_posts.selectExpr("post_id", "day as known_since"),
            "post_id",
            "left",
        )
        .withColumns(
            {"load_day": col("day"), "day": coalesce("known_since", first_seen_day)}
        )
        .drop("known_since")
    )


def _merge_deliveries(rows: DataFrame) -> DataFrame:
    is_deleted = bool_or("is_deleted")
    return rows.groupBy("day", "post_id").agg(
        is_deleted.alias("is_deleted"),
        F.sum("deliveries").alias("deliveries"),
        F.max("last_received_at").alias("last_received_at"),
        when(~is_deleted, F.min("first")).alias("first"),
    )
