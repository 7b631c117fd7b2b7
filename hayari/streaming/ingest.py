"""Ingest the raw JSON feed into a typed table of posts."""

from pyspark.sql import DataFrame, SparkSession

from hayari.functions.clock import utc_date
from hayari.sinks.tables import AppendTable
from hayari.sources.feed import parse_feed
from hayari.streaming.runner import CATCH_UP, Intake, cached, run_batches
from hayari.workspace import Folder, resolve_job_folder

STATUS_SCHEMA = (
    "line_id bigint, received_at timestamp, post_id bigint, ts timestamp, user_id bigint,"
    " repost_of bigint, lang string, text string, day date"
)
QUARANTINE_SCHEMA = "line_id bigint, received_at timestamp, payload string"


def feed_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Append feed statuses to a posts table partitioned by arrival date, and quarantine bad lines.

    The output tables are `posts.parquet` and `quarantine` in the work directory.
    """
    folder = resolve_job_folder(spark, work_dir)
    posts = AppendTable(folder / "posts.parquet", STATUS_SCHEMA, ["day"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as lines:
            quarantine_bad_lines(lines, folder, batch_id)
            statuses = lines.filter("kind = 'status'").withColumn(
                "day", utc_date("received_at")
            )
            posts.append(statuses, batch_id)

    feed = parse_feed(intake.read_texts(spark, data_dir, "feed_lines"))
    run_batches(feed, process_batch, folder, intake)
    return posts.read().drop("day")


def quarantine_bad_lines(lines: DataFrame, folder: Folder, batch_id: int) -> None:
    """Append the malformed lines of a parsed micro-batch to `quarantine` in `folder`."""
    quarantine = AppendTable(folder / "quarantine", QUARANTINE_SCHEMA)
    quarantine.append(lines.filter("kind = 'bad'"), batch_id)
